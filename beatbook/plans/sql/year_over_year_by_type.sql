WITH counts AS (
    SELECT crime_type, year(day) AS y, month(day) AS m, count(*) AS k
    FROM reports WHERE day IS NOT NULL AND crime_type IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT crime_type, unnest(generate_series(DATE '2020-01-01', (SELECT max(day) FROM reports), INTERVAL 1 MONTH)) AS t
    FROM counts GROUP BY crime_type
)
SELECT crime_type, strftime(t, '%Y-%m') AS year_month,
    sum(if(y = year(t) AND m = month(t), k, 0))::BIGINT AS n,
    sum(if(y = year(t) - 1 AND m = month(t), k, 0))::BIGINT AS n_prior,
    sum(if(y = year(t) AND m <= month(t), k, 0))::BIGINT AS ytd,
    sum(if(y = year(t) - 1 AND m <= month(t), k, 0))::BIGINT AS ytd_prior,
    n / nullif(n_prior, 0) AS ratio
FROM grid JOIN counts USING (crime_type)
GROUP BY crime_type, t
