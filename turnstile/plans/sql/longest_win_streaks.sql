WITH s AS (
    SELECT team_id AS tid, game_id, game_dt, CAST(score > opponent_score AS INTEGER) AS win FROM games WHERE NOT canceled
    UNION ALL
    SELECT opponent_team_id, game_id, game_dt, CAST(opponent_score > score AS INTEGER) FROM games WHERE NOT canceled
), m AS (
    SELECT *, sum(1 - win) OVER (PARTITION BY tid ORDER BY game_dt, game_id ROWS UNBOUNDED PRECEDING) AS brk
    FROM s WHERE tid IS NOT NULL
), runs AS (
    SELECT tid, count(*) AS len, min(game_dt) AS st, max(game_dt) AS en FROM m WHERE win = 1 GROUP BY tid, brk
), best AS (
    SELECT tid, len, st, en, row_number() OVER (PARTITION BY tid ORDER BY len DESC, st) AS rn FROM runs
)
SELECT t.tid AS team_id, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_win_streak, b.st AS streak_start, b.en AS streak_end
FROM (SELECT DISTINCT tid FROM m) t LEFT JOIN best b ON b.tid = t.tid AND b.rn = 1
