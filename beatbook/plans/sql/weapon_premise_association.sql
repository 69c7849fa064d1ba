SELECT *, sum(n) OVER (PARTITION BY weapon) * sum(n) OVER (PARTITION BY premise) / sum(n) OVER () AS expected,
    n / expected AS lift
FROM (
    SELECT weapon, premis_desc AS premise, count(*) AS n
    FROM reports WHERE weapon IS NOT NULL AND premis_desc IS NOT NULL GROUP BY ALL
)
