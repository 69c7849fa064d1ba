SELECT row_number() OVER (ORDER BY n, area)::INT AS rank, area, n
FROM (
    SELECT string_split(raw_line, ',')[5] AS area, count(*) AS n
    FROM incident_lines WHERE area IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 11
