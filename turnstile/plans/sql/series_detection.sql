WITH m AS (
    SELECT *, CASE WHEN lag(game_id) OVER w IS NULL
                     OR lag(opponent_team_id) OVER w IS DISTINCT FROM opponent_team_id
                     OR lag(venue_id) OVER w IS DISTINCT FROM venue_id THEN 1 ELSE 0 END AS new_series
    FROM games WINDOW w AS (PARTITION BY team_id ORDER BY game_dt, game_id)
), n AS (
    SELECT *, sum(new_series) OVER (PARTITION BY team_id ORDER BY game_dt, game_id ROWS UNBOUNDED PRECEDING) AS sno FROM m
)
SELECT team_id, min(game_dt) AS series_start, max(game_dt) AS series_end, any_value(opponent_team_id) AS opponent_team_id,
    any_value(venue_id) AS venue_id, CAST(count(*) AS INTEGER) AS n_games, CAST(sum(attendance) AS BIGINT) AS total_attendance
FROM n GROUP BY team_id, sno
