SELECT g.venue_id, any_value(v.name) AS venue_name, any_value(v.capacity) AS capacity,
    count(*) AS n_games,
    count(*) FILTER (WHERE g.canceled) AS n_canceled,
    count(*) FILTER (WHERE g.attendance > 0) AS n_reported,
    CAST(sum(g.attendance) AS BIGINT) AS total_attendance,
    avg(g.attendance) FILTER (WHERE g.attendance > 0) AS avg_reported_attendance,
    avg(g.attendance) FILTER (WHERE g.attendance > 0) / NULLIF(CAST(any_value(v.capacity) AS DOUBLE), 0) AS avg_fill_rate,
    count(*) FILTER (WHERE v.capacity > 0 AND g.attendance > v.capacity) AS n_over_capacity
FROM games g LEFT JOIN venues v ON v.venue_id = g.venue_id
GROUP BY g.venue_id
