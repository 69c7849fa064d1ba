WITH export AS (
    SELECT * REPLACE (wide_hour AS hour, wide_age AS age) FROM records WHERE NOT big
), dimensions AS (
    SELECT
        CASE WHEN fields[10] IN (
            SELECT fields[10] FROM export WHERE fields[10] IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
        ) THEN fields[10] END AS type,
        CASE WHEN fields[18] IN (
            SELECT fields[18] FROM export WHERE fields[18] <> 'None' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
        ) THEN fields[18] END AS weapon,
        hour::VARCHAR AS hour,
        isodow(occurred)::VARCHAR AS weekday,
        CASE WHEN year(occurred) < 2022 THEN strftime(occurred, '%Y-%m') END AS month,
        CASE WHEN age >= 60 THEN '>=60' WHEN age >= 40 THEN '40-60' WHEN age >= 25 THEN '25-40'
            WHEN age >= 18 THEN '18-25' WHEN age > 0 THEN '<18' END AS age,
        CASE WHEN fields[13] IN ('F', 'M') THEN fields[13] END AS sex
    FROM export
)
SELECT chart, x, series, count(*) AS n
FROM (
    SELECT 'type' AS chart, type AS x, '' AS series FROM dimensions
    UNION ALL SELECT 'weapon', weapon, '' FROM dimensions
    UNION ALL SELECT 'hour', hour, '' FROM dimensions
    UNION ALL SELECT 'weekday', weekday, '' FROM dimensions
    UNION ALL SELECT 'month', month, '' FROM dimensions
    UNION ALL SELECT 'type_hour', hour, type FROM dimensions
    UNION ALL SELECT 'type_month', month, type FROM dimensions
    UNION ALL SELECT 'weapon_hour', hour, weapon FROM dimensions
    UNION ALL SELECT 'weapon_month', month, weapon FROM dimensions
    UNION ALL SELECT 'age_month', month, age FROM dimensions
    UNION ALL SELECT 'sex_month', month, sex FROM dimensions
)
WHERE x IS NOT NULL AND series IS NOT NULL
GROUP BY ALL
