SELECT venue_id, game_dt_dow, count(*) AS n_games, avg(attendance) AS avg_attendance
FROM games WHERE attendance > 0 GROUP BY venue_id, game_dt_dow
