SELECT team_id, substr(game_dt_local, 1, 7) AS month, count(*) AS n_games,
    CAST(sum(attendance) AS BIGINT) AS total_attendance, avg(attendance) AS avg_attendance
FROM games WHERE NOT canceled GROUP BY team_id, month
