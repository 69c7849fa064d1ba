SELECT area, row_number() OVER (PARTITION BY area ORDER BY n DESC, crime_type)::INT AS rank, crime_type, n,
    n / sum(n) OVER (PARTITION BY area) AS share,
    share / (sum(n) OVER (PARTITION BY crime_type) / sum(n) OVER ()) AS location_quotient
FROM (
    SELECT area, crime_type, count(*) AS n FROM reports WHERE area IS NOT NULL AND crime_type IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 5
