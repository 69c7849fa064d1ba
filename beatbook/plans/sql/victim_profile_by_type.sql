SELECT *, share / (sum(n) OVER (PARTITION BY sex, age_band) / sum(n) OVER ()) AS relative_share
FROM (
    SELECT crime_type, sex, age_band, count(*) AS n, n / sum(n) OVER (PARTITION BY crime_type) AS share
    FROM reports WHERE crime_type IS NOT NULL AND sex IS NOT NULL AND vict_age > 0
    GROUP BY crime_type, sex, age_band
)
