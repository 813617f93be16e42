WITH r AS (SELECT * FROM games WHERE attendance > 0),
s AS (SELECT venue_id, avg(attendance) AS m, stddev_samp(attendance) AS sd, count(*) AS n FROM r GROUP BY venue_id)
SELECT r.game_id, r.venue_id, r.attendance, s.m AS venue_mean, s.sd AS venue_stddev, (r.attendance - s.m) / s.sd AS z
FROM r JOIN s ON s.venue_id = r.venue_id
WHERE s.n >= 2 AND s.sd > 0 AND abs((r.attendance - s.m) / s.sd) > 3
