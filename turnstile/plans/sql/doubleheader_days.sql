SELECT team_id, CAST(substr(game_dt_local, 1, 10) AS DATE) AS local_date, CAST(count(*) AS INTEGER) AS n_games,
    arg_min(game_id, (game_dt, game_id)) AS first_game_id,
    arg_max(game_id, (game_dt, game_id)) AS last_game_id,
    CAST(sum(attendance) AS BIGINT) AS total_attendance,
    CAST(count(*) FILTER (WHERE attendance = 0 AND NOT canceled) AS INTEGER) AS n_zero_played
FROM games GROUP BY team_id, local_date HAVING count(*) >= 2
