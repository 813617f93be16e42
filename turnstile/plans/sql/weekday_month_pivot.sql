SELECT substr(game_dt_local, 1, 7) AS month,
    avg(attendance) FILTER (WHERE game_dt_dow = 'Monday') AS monday,
    avg(attendance) FILTER (WHERE game_dt_dow = 'Tuesday') AS tuesday,
    avg(attendance) FILTER (WHERE game_dt_dow = 'Wednesday') AS wednesday,
    avg(attendance) FILTER (WHERE game_dt_dow = 'Thursday') AS thursday,
    avg(attendance) FILTER (WHERE game_dt_dow = 'Friday') AS friday,
    avg(attendance) FILTER (WHERE game_dt_dow = 'Saturday') AS saturday,
    avg(attendance) FILTER (WHERE game_dt_dow = 'Sunday') AS sunday
FROM games WHERE attendance > 0 GROUP BY month
