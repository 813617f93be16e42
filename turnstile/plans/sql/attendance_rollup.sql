WITH g AS (SELECT substr(game_dt_local, 1, 7) AS month, team_id, attendance FROM games WHERE NOT canceled)
SELECT 'team_month' AS level, month, team_id, count(*) AS n_games, CAST(sum(attendance) AS BIGINT) AS total_attendance FROM g GROUP BY month, team_id
UNION ALL
SELECT 'month', month, NULL, count(*), CAST(sum(attendance) AS BIGINT) FROM g GROUP BY month
UNION ALL
SELECT 'total', NULL, NULL, count(*), CAST(sum(attendance) AS BIGINT) FROM g
