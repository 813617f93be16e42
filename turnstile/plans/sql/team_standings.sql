WITH s AS (
    SELECT team_id AS tid, score AS own, opponent_score AS other FROM games WHERE NOT canceled
    UNION ALL
    SELECT opponent_team_id, opponent_score, score FROM games WHERE NOT canceled
), per AS (
    SELECT tid,
        count(*) FILTER (WHERE own > other) AS wins,
        count(*) FILTER (WHERE own < other) AS losses,
        count(*) FILTER (WHERE own = other) AS ties,
        CAST(sum(own) AS BIGINT) AS runs_for, CAST(sum(other) AS BIGINT) AS runs_against
    FROM s WHERE tid IS NOT NULL GROUP BY tid
)
SELECT per.tid AS team_id, t.abbr, wins + losses + ties AS games_played, wins, losses, ties,
    runs_for, runs_against, runs_for - runs_against AS run_diff,
    wins / CAST(wins + losses + ties AS DOUBLE) AS win_pct
FROM per LEFT JOIN teams t ON t.team_id = per.tid
