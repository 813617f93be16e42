WITH r AS (SELECT * FROM games WHERE attendance > 0),
m AS (SELECT team_id, avg(attendance) AS mean FROM r GROUP BY team_id)
SELECT r.team_id, r.opponent_team_id, count(*) AS n_games, avg(r.attendance) AS avg_attendance,
    avg(r.attendance) / any_value(m.mean) AS relative_draw
FROM r JOIN m ON m.team_id = r.team_id GROUP BY r.team_id, r.opponent_team_id
