WITH ro AS (
    SELECT DISTINCT doc_id, t.team.abbreviation AS abbr
    FROM (SELECT doc_id, unnest(sports[1].leagues[1].teams) AS t FROM team_index)
    WHERE t.team.abbreviation IS NOT NULL
)
SELECT ro.doc_id, CAST(count(DISTINCT ro.abbr) AS INTEGER) AS n_teams, count(g.game_id) AS n_home_games,
    CAST(sum(g.attendance) AS BIGINT) AS total_attendance,
    avg(g.attendance) FILTER (WHERE g.attendance > 0) AS avg_reported_attendance
FROM ro LEFT JOIN games g ON g.team_abbr = ro.abbr
GROUP BY ro.doc_id
