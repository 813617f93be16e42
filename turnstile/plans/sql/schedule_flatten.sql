SELECT schedule_abbr, fetched_at,
    CASE WHEN regexp_full_match(event.id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(event.id) AS BIGINT) END AS game_id,
    CAST(comp_pos AS INTEGER) AS comp_pos,
    TRY_CAST(event.date AS TIMESTAMPTZ) AS game_dt,
    event.shortName AS short_name,
    comp.venue.fullName AS venue_name,
    comp.attendance AS attendance,
    comp.neutralSite AS neutral_site,
    list_filter(comp.competitors, lambda c: c.homeAway = 'home')[1].team.abbreviation AS home_abbr,
    list_filter(comp.competitors, lambda c: c.homeAway = 'away')[1].team.abbreviation AS away_abbr,
    CAST(coalesce(len(comp.competitors), 0) AS INTEGER) AS n_competitors
FROM (
    SELECT schedule_abbr, fetched_at, event,
        unnest(event.competitions) AS comp,
        generate_subscripts(event.competitions, 1) - 1 AS comp_pos
    FROM schedule_events
)
