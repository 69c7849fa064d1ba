SELECT row_number() OVER (ORDER BY n, weekday)::INT AS rank, weekday, n
FROM (SELECT isodow(day)::INT AS weekday, count(*) AS n FROM reports WHERE day IS NOT NULL GROUP BY ALL)
