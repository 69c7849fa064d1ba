WITH addresses AS (
    SELECT area, year(day)::INT AS year, address, count(*) AS k
    FROM reports WHERE area IS NOT NULL AND day IS NOT NULL AND address IS NOT NULL GROUP BY ALL
)
SELECT area, year, sum(k)::BIGINT AS n, count(*) AS n_addresses, min(place) FILTER (reaches_half) AS n_for_half,
    (n_addresses + 1 - 2 * sum(place * k) / n) / n_addresses AS gini
FROM (
    SELECT *, row_number() OVER by_size AS place,
        2 * sum(k) OVER by_size >= sum(k) OVER (PARTITION BY area, year) AS reaches_half
    FROM addresses WINDOW by_size AS (PARTITION BY area, year ORDER BY k DESC, address)
)
GROUP BY area, year
