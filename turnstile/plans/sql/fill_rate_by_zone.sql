SELECT z.timezone, count(*) AS n_games, avg(g.attendance / CAST(v.capacity AS DOUBLE)) AS avg_fill_rate
FROM games g JOIN venues v ON v.venue_id = g.venue_id LEFT JOIN zones z ON z.venue_id = g.venue_id
WHERE g.attendance > 0 AND v.capacity > 0 GROUP BY z.timezone
