WITH RECURSIVE used AS (
    SELECT codes AS pattern, count(*) OVER () AS n_all FROM reports WHERE len(codes) > 0
), contained AS (
    SELECT pattern, n_all, [unnest(pattern)] AS members FROM used
    UNION ALL
    SELECT pattern, n_all, list_append(members, code)
    FROM (SELECT *, unnest(pattern) AS code FROM contained WHERE len(members) < 5)
    WHERE code > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, code) >= greatest(10, n_all / 500)
)
SELECT array_to_string(members, ' ') AS codes, len(members)::INT AS size, count(*) AS n, n / n_all AS support
FROM contained WHERE len(members) > 1 GROUP BY members, n_all
