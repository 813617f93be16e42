SELECT g.team_id, count(*) AS n_games, CAST(sum(r.revenue) AS BIGINT) AS total_revenue,
    CAST(sum(g.attendance) AS BIGINT) AS total_attendance,
    sum(r.revenue) / NULLIF(CAST(sum(g.attendance) AS DOUBLE), 0) AS revenue_per_attendee
FROM revenue_table r JOIN games g ON g.game_id = r.game_id
WHERE r.revenue IS NOT NULL GROUP BY g.team_id
