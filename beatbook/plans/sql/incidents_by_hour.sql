SELECT hour, count(*) AS n FROM reports WHERE hour IS NOT NULL GROUP BY hour
