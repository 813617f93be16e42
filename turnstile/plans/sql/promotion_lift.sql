WITH g AS (
    SELECT g.team_abbr, g.attendance,
        EXISTS (SELECT 1 FROM promotions_table p WHERE p.team_abbr = g.team_abbr
                AND p.game_date_local = CAST(substr(g.game_dt_local, 1, 10) AS DATE)) AS promo
    FROM games g WHERE g.attendance > 0 AND NOT g.canceled
)
SELECT team_abbr, count(*) FILTER (WHERE promo) AS promo_games, avg(attendance) FILTER (WHERE promo) AS promo_avg,
    count(*) FILTER (WHERE NOT promo) AS other_games, avg(attendance) FILTER (WHERE NOT promo) AS other_avg,
    avg(attendance) FILTER (WHERE promo) / avg(attendance) FILTER (WHERE NOT promo) - 1 AS lift
FROM g GROUP BY team_abbr
