WITH used AS (
    SELECT crime_type, codes, count(*) OVER (PARTITION BY crime_type) AS n_type
    FROM reports WHERE len(codes) > 0 AND crime_type IS NOT NULL
), counts AS (
    SELECT crime_type, mo_code, count(*) AS n, n / sum(n) OVER (PARTITION BY mo_code) AS specificity,
        n / n_type AS coverage
    FROM (SELECT *, unnest(codes) AS mo_code FROM used)
    GROUP BY crime_type, mo_code, n_type
)
SELECT crime_type, row_number() OVER (PARTITION BY crime_type ORDER BY specificity DESC, n DESC, mo_code)::INT AS rank,
    mo_code, n, specificity, coverage
FROM counts WHERE n >= 5 QUALIFY rank <= 5
