SELECT crime_type, n, n_negative, list_avg(delays) AS mean_days,
    delays[(50 * n + 99) // 100] AS p50, delays[(90 * n + 99) // 100] AS p90, delays[(99 * n + 99) // 100] AS p99
FROM (
    SELECT crime_type, count(*) FILTER (delay >= 0) AS n, count(*) FILTER (delay < 0) AS n_negative,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM (SELECT crime_type, (reported - day)::INT AS delay FROM reports)
    WHERE crime_type IS NOT NULL AND delay IS NOT NULL
    GROUP BY crime_type
)
