SELECT row_number() OVER (ORDER BY n, weekday)::INT AS rank, weekday, n
FROM (
    SELECT dayofweek(date_trunc('month', day) + INTERVAL 1 MONTH + to_days(day(day) - 1))::INT + 1 AS weekday,
        count(*) AS n
    FROM reports WHERE day IS NOT NULL GROUP BY ALL
)
