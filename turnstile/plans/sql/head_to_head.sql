WITH p AS (
    SELECT least(team_id, opponent_team_id) AS a, greatest(team_id, opponent_team_id) AS b,
        CASE WHEN team_id < opponent_team_id THEN score ELSE opponent_score END AS sa,
        CASE WHEN team_id < opponent_team_id THEN opponent_score ELSE score END AS sb
    FROM games WHERE NOT canceled AND team_id IS NOT NULL AND opponent_team_id IS NOT NULL
)
SELECT a AS team_a_id, b AS team_b_id, count(*) AS games,
    count(*) FILTER (WHERE sa > sb) AS a_wins, count(*) FILTER (WHERE sa < sb) AS b_wins,
    count(*) FILTER (WHERE sa = sb) AS ties,
    CAST(sum(sa) AS BIGINT) AS a_runs, CAST(sum(sb) AS BIGINT) AS b_runs
FROM p GROUP BY a, b
