SELECT dr_no, rule, count(*) AS n_rows
FROM (
    SELECT dr_no,
        day IS NULL AS date_occ,
        reported IS NULL AS date_rptd,
        reported < day AS date_order,
        time_occ IS NULL OR time_occ < 0 OR hour > 23 OR time_occ % 100 > 59 AS time,
        vict_age IS NULL OR vict_age NOT BETWEEN 0 AND 110 AS age,
        NOT located AS coordinates,
        NOT EXISTS (FROM crime_codes WHERE crm_cd = reports.crm_cd) AS crime_code,
        NOT EXISTS (FROM districts WHERE rpt_dist_no = reports.rpt_dist_no AND area = reports.area) AS district,
        count(*) OVER (PARTITION BY dr_no) > 1 AS repeated
    FROM reports
) UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE dr_no)))
WHERE broken
GROUP BY ALL
