WITH edges AS (
    SELECT rpt_dist_no AS district, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
    FROM districts
    WHERE len(boundary) >= 3
        AND len(boundary) = len(list_filter(boundary, lambda corner: isfinite(corner.lat) AND isfinite(corner.lon)))
), inside AS (
    SELECT lat, lon, district
    FROM (SELECT DISTINCT lat, lon FROM reports WHERE located)
    JOIN edges ON lat >= least(a.lat, b.lat) AND lat < greatest(a.lat, b.lat)
    WHERE lon < a.lon + (lat - a.lat) * ((b.lon - a.lon) / (b.lat - a.lat))
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT dr_no, rpt_dist_no, found_district, coalesce(found_district = rpt_dist_no, false) AS agrees
FROM reports LEFT JOIN (SELECT lat, lon, min(district) AS found_district FROM inside GROUP BY ALL) USING (lat, lon)
WHERE located
