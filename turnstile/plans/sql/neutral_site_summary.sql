WITH n AS (SELECT * FROM games WHERE neutral_site),
c AS (
    SELECT venue_id, count(DISTINCT club) AS n_teams FROM (
        SELECT venue_id, team_id AS club FROM n UNION ALL SELECT venue_id, opponent_team_id FROM n
    ) GROUP BY venue_id
)
SELECT n.venue_id, any_value(v.name) AS venue_name, count(*) AS n_games,
    CAST(sum(n.attendance) AS BIGINT) AS total_attendance,
    avg(n.attendance) FILTER (WHERE n.attendance > 0) AS avg_reported_attendance,
    CAST(any_value(c.n_teams) AS BIGINT) AS n_teams
FROM n LEFT JOIN venues v ON v.venue_id = n.venue_id LEFT JOIN c ON c.venue_id = n.venue_id
GROUP BY n.venue_id
