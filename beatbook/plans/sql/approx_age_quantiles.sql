SELECT crime_type, sex, n, ages[(n + 9) // 10] AS p10, ages[(n + 1) // 2] AS p50, ages[(9 * n + 9) // 10] AS p90
FROM (
    SELECT crime_type, sex, count(*) AS n, list(vict_age ORDER BY vict_age) AS ages
    FROM reports WHERE crime_type IS NOT NULL AND sex IS NOT NULL AND vict_age > 0
    GROUP BY ALL
)
