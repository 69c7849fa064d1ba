WITH donors AS (
    SELECT address, cross_street, lat, lon, count(*) AS n FROM reports WHERE located GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY address, cross_street ORDER BY n DESC, lat, lon) = 1
)
SELECT dr_no, reports.address, donors.lat, donors.lon, coalesce(n, 0) AS n_support
FROM reports
LEFT JOIN donors ON donors.address = reports.address AND donors.cross_street IS NOT DISTINCT FROM reports.cross_street
WHERE NOT located
