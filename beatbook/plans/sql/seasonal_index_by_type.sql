WITH used AS (
    SELECT crime_type, date_diff('month', DATE '2020-01-01', day) AS t FROM reports WHERE day >= DATE '2020-01-01'
), series AS (
    SELECT crime_type, t, count(used.t) AS n
    FROM (
        SELECT crime_type, unnest(generate_series(0, (SELECT max(t) FROM used))) AS t
        FROM used WHERE crime_type IS NOT NULL GROUP BY crime_type
    ) LEFT JOIN used USING (crime_type, t)
    GROUP BY ALL
), trends AS (
    SELECT own.crime_type, own.t, own.n, sum(if(abs(near.t - own.t) = 6, near.n / 2, near.n)) / 12 AS trend
    FROM series AS own JOIN series AS near ON near.crime_type = own.crime_type AND abs(near.t - own.t) <= 6
    GROUP BY ALL HAVING count(*) = 13
)
SELECT crime_type, (t % 12 + 1)::INT AS month, count(*)::INT AS n_years, avg(n / trend) AS seasonal_index
FROM trends WHERE trend > 0 GROUP BY ALL
