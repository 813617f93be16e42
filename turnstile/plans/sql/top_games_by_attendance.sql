SELECT CAST(rank AS INTEGER) AS rank, game_id, game_dt, venue_id, team_abbr, opponent_team_abbr, attendance FROM (
    SELECT *, row_number() OVER (ORDER BY attendance DESC, game_dt, game_id) AS rank
    FROM games WHERE attendance IS NOT NULL
) WHERE rank <= 100
