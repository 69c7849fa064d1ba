SELECT hour, crime_type, count(*) AS n
FROM reports
WHERE hour IS NOT NULL AND crime_type IN (
    SELECT crime_type FROM reports WHERE crime_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
GROUP BY ALL
