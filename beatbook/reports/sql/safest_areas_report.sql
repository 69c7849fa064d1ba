SELECT row_number() OVER (ORDER BY n, area)::INT AS rank, area, n, area || ', ' || n AS line
FROM (SELECT fields[5] AS area, count(*) AS n FROM records WHERE NOT big AND area IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10
