SELECT dr_no, array_to_string(list_transform([*COLUMNS(*)], lambda field:
    CASE WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
        ELSE coalesce(field, '') END
), ',') AS line
FROM (
    SELECT * REPLACE (
        printf(if(time_occ < 0, '%d', '%04d'), time_occ) AS time_occ,
        part_1_2::VARCHAR AS part_1_2,
        vict_age::VARCHAR AS vict_age,
        if(isfinite(lat), printf('%.4f', lat), NULL) AS lat,
        if(isfinite(lon), printf('%.4f', lon), NULL) AS lon)
    FROM incidents
)
