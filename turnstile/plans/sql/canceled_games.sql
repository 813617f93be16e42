SELECT game_id, game_dt, venue_id, team_abbr, opponent_team_abbr, notes FROM games WHERE canceled ORDER BY game_dt
