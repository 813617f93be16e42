SELECT g.game_id, g.venue_id, g.attendance, v.capacity, g.attendance - v.capacity AS excess,
    g.attendance / CAST(v.capacity AS DOUBLE) AS fill_rate
FROM games g JOIN venues v ON v.venue_id = g.venue_id
WHERE v.capacity > 0 AND g.attendance > v.capacity
