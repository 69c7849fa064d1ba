WITH used AS (
    SELECT area, hour, isodow(day) AS weekday
    FROM reports WHERE day IS NOT NULL AND area IS NOT NULL AND time_occ BETWEEN 0 AND 2399
)
SELECT area, hour,
    count(*) FILTER (weekday = 1) AS mon, count(*) FILTER (weekday = 2) AS tue, count(*) FILTER (weekday = 3) AS wed,
    count(*) FILTER (weekday = 4) AS thu, count(*) FILTER (weekday = 5) AS fri, count(*) FILTER (weekday = 6) AS sat,
    count(*) FILTER (weekday = 7) AS sun, count(weekday) AS total
FROM (SELECT area, unnest(range(24))::INT AS hour FROM used GROUP BY area) LEFT JOIN used USING (area, hour)
GROUP BY ALL
