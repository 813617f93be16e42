SELECT game_id, team_id, game_dt, attendance,
    CAST(row_number() OVER w AS INTEGER) AS game_number,
    CAST(sum(attendance) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_attendance
FROM games WINDOW w AS (PARTITION BY team_id ORDER BY game_dt, game_id)
