WITH offences AS (
    SELECT DISTINCT dr_no, crm_cd, day, lat, lon FROM reports WHERE located AND day IS NOT NULL AND crm_cd IS NOT NULL
), followed AS (
    SELECT a.dr_no, a.crm_cd, a.day, a.lat, a.lon,
        count(*) AS near, count(*) FILTER (a.lat = b.lat AND a.lon = b.lon) AS same_point
    FROM (SELECT *, day + unnest(range(1, 15))::INT AS later FROM offences) AS a
    JOIN offences AS b ON b.crm_cd = a.crm_cd AND b.day = a.later
    WHERE 2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 200
    GROUP BY ALL
)
SELECT offences.*, coalesce(near, 0) AS n_near, coalesce(same_point, 0) AS n_same_point
FROM offences LEFT JOIN followed USING (dr_no, crm_cd, day, lat, lon)
