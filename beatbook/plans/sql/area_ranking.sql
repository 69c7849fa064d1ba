WITH usual_names AS (
    SELECT area, area_name FROM incidents WHERE area_name IS NOT NULL GROUP BY area, area_name
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, area_name) = 1
)
SELECT area, area_name, n, n / sum(n) OVER () AS share,
    row_number() OVER (ORDER BY n, area)::INT AS rank_fewest,
    row_number() OVER (ORDER BY n DESC, area)::INT AS rank_most
FROM (SELECT area, count(*) AS n FROM incidents WHERE area IS NOT NULL GROUP BY area)
LEFT JOIN usual_names USING (area)
