-- Season tables in plain SQL (DuckDB dialect), written independently of the
-- DataFrame plans to cross-check them: roster, teams, venue records, venues,
-- name and zone lookups, and the games table for one cut-off instant.
-- {as_of} is replaced by a TIMESTAMPTZ literal; each query file appends its
-- final SELECT to this WITH list.
WITH
roster AS (
    SELECT DISTINCT t.team.abbreviation AS abbr
    FROM (SELECT unnest(sports[1].leagues[1].teams) AS t FROM team_index)
    WHERE t.team.abbreviation IS NOT NULL
),
rostered_docs AS (
    SELECT * FROM team_docs WHERE request_abbr IN (SELECT abbr FROM roster)
),
team_rows AS (
    SELECT fetched_at, doc_id,
        CASE WHEN regexp_full_match(team.id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(team.id) AS BIGINT) END AS team_id,
        team.name AS name, team.abbreviation AS abbr, team.displayName AS full_name,
        team.location AS location,
        CASE WHEN regexp_full_match(team.franchise.venue.id, '\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(trim(team.franchise.venue.id) AS BIGINT) END AS venue_id
    FROM rostered_docs
),
teams AS (
    SELECT CAST(row_number() OVER (ORDER BY fetched_at, doc_id) AS BIGINT) AS id,
        team_id, name, abbr, full_name, location, venue_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY fetched_at, doc_id) AS rn
        FROM team_rows WHERE team_id IS NOT NULL
    ) WHERE rn = 1
),
team_abbrs AS (SELECT DISTINCT abbr FROM teams WHERE abbr IS NOT NULL),
hand_venue_rows AS (SELECT *, row_number() OVER () AS rowno FROM hand_venues),
venue_record_rows AS (
    SELECT 0 AS src, fetched_at, doc_id, CAST(0 AS BIGINT) AS rowno,
        CASE WHEN regexp_full_match(team.franchise.venue.id, '\s*[+-]?[0-9]+\s*')
             THEN TRY_CAST(trim(team.franchise.venue.id) AS BIGINT) END AS venue_id,
        team.franchise.venue.fullName AS name,
        team.franchise.venue.capacity AS capacity,
        team.franchise.venue.indoor AS indoor0,
        team.franchise.venue.grass AS grass,
        team.franchise.venue.address.city AS city,
        team.franchise.venue.address.state AS state,
        team.franchise.venue.address.zipCode AS zipcode
    FROM rostered_docs
    UNION ALL
    SELECT 1, NULL, NULL, rowno,
        CASE WHEN regexp_full_match(venue_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(venue_id) AS BIGINT) END,
        name,
        CASE WHEN regexp_full_match(capacity, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(capacity) AS INTEGER) END,
        CASE WHEN indoor IN ('True', '1') THEN true WHEN indoor IN ('False', '0') THEN false END,
        CASE WHEN grass IN ('True', '1') THEN true WHEN grass IN ('False', '0') THEN false END,
        city, state, zipcode
    FROM hand_venue_rows
),
venue_records AS (
    SELECT *, CASE WHEN src = 0 AND venue_id = 1 THEN false ELSE indoor0 END AS indoor,
        row_number() OVER (ORDER BY src, fetched_at, doc_id, rowno) AS rec_order
    FROM venue_record_rows WHERE venue_id IS NOT NULL
),
venues AS (
    SELECT CAST(row_number() OVER (ORDER BY rec_order) AS BIGINT) AS id,
        venue_id, name, capacity, indoor, grass, city, state, zipcode
    FROM (
        SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY rec_order) AS rn FROM venue_records
    ) WHERE rn = 1
),
name_lookup AS (
    SELECT name AS venue_name, arg_max(venue_id, rec_order) AS venue_id
    FROM venue_records WHERE name IS NOT NULL GROUP BY name
),
zone_rows AS (
    SELECT CASE WHEN regexp_full_match(venue_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(venue_id) AS BIGINT) END AS venue_id,
        timezone, row_number() OVER () AS rowno
    FROM venue_zones
),
zones AS (
    SELECT venue_id, arg_max(timezone, rowno) AS timezone FROM zone_rows
    WHERE venue_id IS NOT NULL GROUP BY venue_id
),
numbered_events AS (SELECT *, row_number() OVER () AS rowno FROM schedule_events),
settled AS (
    SELECT * FROM numbered_events
    WHERE fetched_at <= {as_of}
      AND schedule_abbr IN (SELECT abbr FROM team_abbrs)
      AND TRY_CAST(event.date AS TIMESTAMPTZ) + INTERVAL 5 HOUR <= fetched_at
),
comps AS (
    SELECT schedule_abbr, fetched_at, rowno,
        CASE WHEN regexp_full_match(event.id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(event.id) AS BIGINT) END AS game_id,
        TRY_CAST(event.date AS TIMESTAMPTZ) AS game_dt,
        event.shortName AS short_name,
        unnest(event.competitions) AS comp,
        generate_subscripts(event.competitions, 1) - 1 AS comp_pos
    FROM settled
),
sides AS (
    SELECT *,
        list_filter(comp.competitors, lambda c: c.team.abbreviation = schedule_abbr)[1] AS me,
        list_filter(comp.competitors, lambda c: c.team.abbreviation IS DISTINCT FROM schedule_abbr)[1] AS them
    FROM comps
),
home_candidates AS (
    SELECT game_id, fetched_at, rowno, comp_pos, game_dt, short_name,
        array_to_string(list_transform(comp.notes, lambda n: n.headline), chr(10)) AS notes_joined,
        comp.venue.fullName AS venue_name, comp.attendance AS attendance, comp.neutralSite AS neutral_site,
        CASE WHEN regexp_full_match(me.id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(me.id) AS BIGINT) END AS team_id,
        me.team.abbreviation AS team_abbr,
        CAST(trunc(me.score.value) AS INTEGER) AS score,
        CASE WHEN regexp_full_match(them.id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(them.id) AS BIGINT) END AS opponent_team_id,
        them.team.abbreviation AS opponent_team_abbr,
        CAST(trunc(them.score.value) AS INTEGER) AS opponent_score
    FROM sides WHERE me.homeAway = 'home' AND game_id IS NOT NULL
),
first_home AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at, rowno, comp_pos DESC) AS rn
        FROM home_candidates
    ) WHERE rn = 1
),
located AS (
    SELECT f.*, n.venue_id, z.timezone,
        timezone('UTC', f.game_dt) AS utc_wall,
        timezone(z.timezone, f.game_dt) AS local_wall
    FROM first_home f
    LEFT JOIN name_lookup n ON n.venue_name = f.venue_name
    LEFT JOIN zones z ON z.venue_id = n.venue_id
),
games AS (
    SELECT CAST(row_number() OVER (ORDER BY fetched_at, game_id) AS BIGINT) AS id,
        game_id, game_dt, short_name,
        CASE WHEN regexp_matches(notes_joined, '\S') THEN notes_joined END AS notes,
        venue_id,
        strftime(local_wall, '%Y-%m-%dT%H:%M:%S')
            || CASE WHEN date_diff('minute', utc_wall, local_wall) < 0 THEN '-' ELSE '+' END
            || lpad(CAST(abs(date_diff('minute', utc_wall, local_wall)) // 60 AS VARCHAR), 2, '0') || ':'
            || lpad(CAST(abs(date_diff('minute', utc_wall, local_wall)) % 60 AS VARCHAR), 2, '0') AS game_dt_local,
        dayname(local_wall) AS game_dt_dow,
        attendance, neutral_site, team_id, team_abbr, score,
        opponent_team_id, opponent_team_abbr, opponent_score,
        CASE WHEN score = 0 AND opponent_score = 0 THEN NULL ELSE score > opponent_score END AS winner,
        (score = 0 AND opponent_score = 0) AS canceled
    FROM located
),
hand_promotions AS (SELECT *, row_number() OVER () AS rowno FROM promotions),
promotion_rows AS (
    SELECT rowno,
        CASE WHEN regexp_full_match(venue_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(venue_id) AS BIGINT) END AS venue_id,
        NULLIF(team_abbr, '') AS team_abbr,
        CASE WHEN regexp_full_match(game_date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(game_date_local AS DATE) END AS game_date_local,
        NULLIF(event, '') AS event,
        NULLIF(short_desc, '') AS short_desc
    FROM hand_promotions
),
promotions_table AS (
    SELECT CAST(row_number() OVER (ORDER BY rowno) AS BIGINT) AS id,
        venue_id, team_abbr, game_date_local, event, short_desc
    FROM (
        SELECT *, row_number() OVER (PARTITION BY team_abbr, game_date_local, event ORDER BY rowno) AS rn
        FROM promotion_rows WHERE venue_id IS NOT NULL
    ) WHERE rn = 1
),
hand_revenue AS (SELECT *, row_number() OVER () AS rowno FROM game_revenue),
revenue_rows AS (
    SELECT rowno,
        CASE WHEN regexp_full_match(game_id, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(game_id) AS BIGINT) END AS game_id,
        CASE WHEN regexp_full_match(revenue, '\s*[+-]?[0-9]+(\.0)?\s*')
             THEN TRY_CAST(regexp_replace(trim(revenue), '\.0$', '') AS BIGINT) END AS revenue
    FROM hand_revenue
),
revenue_table AS (
    SELECT CAST(row_number() OVER (ORDER BY rowno) AS BIGINT) AS id, game_id, revenue
    FROM (
        SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY rowno) AS rn
        FROM revenue_rows WHERE game_id IS NOT NULL
    ) WHERE rn = 1
)
