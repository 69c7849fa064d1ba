SELECT hour, weapon, count(*) AS n
FROM reports
WHERE hour IS NOT NULL AND weapon IN (
    SELECT weapon FROM reports WHERE weapon IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
GROUP BY ALL
