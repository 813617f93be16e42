SELECT * FROM games WHERE attendance = 0 AND NOT canceled ORDER BY game_dt
