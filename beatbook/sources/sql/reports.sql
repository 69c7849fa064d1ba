-- The stored incidents, with the meaning of their raw fields.
SELECT *,
    CASE WHEN regexp_full_match(split_part(date_occ, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y')::DATE END AS day,
    CASE WHEN regexp_full_match(split_part(date_rptd, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y')::DATE END AS reported,
    strftime(day, '%Y-%m') AS year_month,
    time_occ // 100 AS hour,
    crm_cd_desc AS crime_type,
    nullif(weapon_desc, 'None') AS weapon,
    CASE WHEN vict_sex IN ('F', 'M') THEN vict_sex END AS sex,
    CASE WHEN vict_age >= 60 THEN '>=60' WHEN vict_age >= 40 THEN '40-60' WHEN vict_age >= 25 THEN '25-40'
        WHEN vict_age >= 18 THEN '18-25' WHEN vict_age > 0 THEN '<18' END AS age_band,
    nullif(trim(regexp_replace(upper(location), ' +', ' ', 'g'), ' '), '') AS address,
    coalesce(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0), false) AS located,
    list_sort(list_distinct(list_filter(string_split(mocodes, ' '), lambda code: code <> ''))) AS codes
FROM incidents
