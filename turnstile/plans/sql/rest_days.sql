WITH s AS (
    SELECT team_id AS tid, game_id, game_dt, CAST(substr(game_dt_local, 1, 10) AS DATE) AS d FROM games
    UNION ALL
    SELECT opponent_team_id, game_id, game_dt, CAST(substr(game_dt_local, 1, 10) AS DATE) FROM games
)
SELECT tid AS team_id, game_id, lag(game_id) OVER w AS prev_game_id,
    CAST(d - lag(d) OVER w AS INTEGER) AS days_since_prev
FROM s WHERE tid IS NOT NULL WINDOW w AS (PARTITION BY tid ORDER BY game_dt, game_id)
