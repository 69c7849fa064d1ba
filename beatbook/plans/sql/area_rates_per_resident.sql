SELECT *, CASE WHEN residents > 0 THEN 1000 * n / residents END AS per_1000
FROM (
    SELECT coalesce(districts.area, 'UNKNOWN') AS area, year(day)::INT AS year, count(*) AS n
    FROM reports LEFT JOIN districts USING (rpt_dist_no) WHERE day IS NOT NULL GROUP BY 1, 2
)
LEFT JOIN (SELECT area, sum(residents)::BIGINT AS residents FROM districts GROUP BY area) USING (area)
