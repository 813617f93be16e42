SELECT game_id, game_dt, team_abbr, opponent_team_abbr, attendance, notes
FROM games WHERE lower(notes) LIKE '%makeup%'
