WITH leading_weapons AS (
    SELECT area, year_month, weapon AS top_weapon FROM reports WHERE weapon IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY area, year_month ORDER BY count(*) DESC, weapon) = 1
)
SELECT area, year_month, count(*) AS n, count(weapon) AS n_armed, n_armed / n AS armed_share, top_weapon
FROM reports LEFT JOIN leading_weapons USING (area, year_month)
WHERE area IS NOT NULL AND day IS NOT NULL
GROUP BY area, year_month, top_weapon
