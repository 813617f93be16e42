SELECT r.id, r.game_id, r.revenue, g.attendance,
    r.revenue / NULLIF(CAST(g.attendance AS DOUBLE), 0) AS avg_revenue_per_seat
FROM revenue_table r JOIN games g ON r.game_id = g.game_id
