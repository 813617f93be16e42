SELECT CAST(5000 * floor(attendance / 5000) AS INTEGER) AS bucket_start, count(*) AS n_games
FROM games WHERE attendance > 0 GROUP BY bucket_start
