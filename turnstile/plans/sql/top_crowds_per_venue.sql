SELECT venue_id, CAST(rank AS INTEGER) AS rank, game_id, game_dt, attendance FROM (
    SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY attendance DESC, game_dt, game_id) AS rank
    FROM games WHERE attendance IS NOT NULL
) WHERE rank <= 3
