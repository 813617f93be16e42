WITH s AS (
    SELECT team_id AS tid, game_id, 'home' AS side, opponent_team_id AS other, game_dt, score AS own, opponent_score AS oth, canceled, attendance FROM games
    UNION ALL
    SELECT opponent_team_id, game_id, 'away', team_id, game_dt, opponent_score, score, canceled, attendance FROM games
)
SELECT tid AS team_id, game_id, side, other AS other_team_id, game_dt, own AS own_score, oth AS other_score,
    CASE WHEN canceled THEN NULL WHEN own > oth THEN 'W' WHEN own < oth THEN 'L' WHEN own = oth THEN 'T' END AS result,
    attendance
FROM s
