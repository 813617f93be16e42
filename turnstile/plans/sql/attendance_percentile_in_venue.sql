SELECT game_id, venue_id, attendance,
    coalesce((rank() OVER w - 1) / NULLIF(CAST(count(*) OVER (PARTITION BY venue_id) - 1 AS DOUBLE), 0), 0.0) AS pct_rank
FROM games WHERE attendance > 0 WINDOW w AS (PARTITION BY venue_id ORDER BY attendance)
