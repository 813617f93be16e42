SELECT game_id, team_id, game_dt, attendance,
    CAST(count(*) OVER w AS INTEGER) AS window_games,
    avg(attendance) OVER w AS rolling_avg
FROM games WHERE attendance > 0
WINDOW w AS (PARTITION BY team_id ORDER BY game_dt, game_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
