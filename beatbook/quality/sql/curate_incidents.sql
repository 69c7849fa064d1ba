WITH sources AS (
    SELECT * FROM latest_rows WHERE dr_no NOT IN (SELECT dr_no FROM updates)
    UNION ALL BY NAME
    SELECT * FROM updates WHERE wins AND change_type <> 'WITHDRAWN'
), flagged AS (
    SELECT *, lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0) AS located FROM sources
)
SELECT dr_no,
    CASE WHEN regexp_full_match(split_part(date_rptd, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y')::DATE END AS reported_on,
    CASE WHEN regexp_full_match(split_part(date_occ, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y')::DATE END AS occurred_on,
    CASE WHEN time_occ BETWEEN 0 AND 2359 AND time_occ % 100 < 60 THEN time_occ // 100 END AS hour,
    coalesce(districts.area, flagged.area) AS area,
    coalesce(crime_codes.crm_cd_desc, flagged.crm_cd_desc) AS crime_type,
    category,
    CASE WHEN vict_age BETWEEN 1 AND 110 THEN vict_age END AS age,
    CASE WHEN vict_sex IN ('F', 'M') THEN vict_sex END AS sex,
    nullif(weapon_desc, 'None') AS weapon,
    CASE WHEN located THEN lat END AS lat,
    CASE WHEN located THEN lon END AS lon
FROM flagged LEFT JOIN districts USING (rpt_dist_no) LEFT JOIN crime_codes USING (crm_cd)
