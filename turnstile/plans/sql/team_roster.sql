SELECT doc_id, fetched_at, CAST(pos - 1 AS INTEGER) AS pos, t.team.abbreviation AS abbr
FROM (
    SELECT doc_id, fetched_at,
        unnest(sports[1].leagues[1].teams) AS t,
        generate_subscripts(sports[1].leagues[1].teams, 1) AS pos
    FROM team_index
)
