WITH s AS (
    SELECT team_id AS tid, 'home' AS side, score AS own, opponent_score AS other, attendance FROM games WHERE NOT canceled
    UNION ALL
    SELECT opponent_team_id, 'away', opponent_score, score, attendance FROM games WHERE NOT canceled
)
SELECT tid AS team_id, side, count(*) AS games_played,
    count(*) FILTER (WHERE own > other) AS wins,
    count(*) FILTER (WHERE own < other) AS losses,
    count(*) FILTER (WHERE own = other) AS ties,
    CAST(sum(attendance) AS BIGINT) AS total_attendance,
    avg(attendance) AS avg_attendance
FROM s WHERE tid IS NOT NULL GROUP BY tid, side
