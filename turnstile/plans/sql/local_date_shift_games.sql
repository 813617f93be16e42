SELECT game_id, game_dt, game_dt_local, CAST(timezone('UTC', game_dt) AS DATE) AS utc_date,
    CAST(substr(game_dt_local, 1, 10) AS DATE) AS local_date,
    CAST(CAST(substr(game_dt_local, 1, 10) AS DATE) - CAST(timezone('UTC', game_dt) AS DATE) AS INTEGER) AS day_shift
FROM games WHERE CAST(substr(game_dt_local, 1, 10) AS DATE) <> CAST(timezone('UTC', game_dt) AS DATE)
