SELECT venue_id, CASE WHEN CAST(substr(game_dt_local, 12, 2) AS INTEGER) >= 17 THEN 'night' ELSE 'day' END AS slot,
    count(*) AS n_games, avg(attendance) AS avg_attendance
FROM games WHERE attendance > 0 GROUP BY venue_id, slot
