SELECT fields[1] AS dr_no, reported AS date_rptd, occurred AS date_occ, fields[4]::INT AS time_occ,
    fields[5] AS area, fields[6] AS area_name, fields[7] AS rpt_dist_no, fields[8]::INT AS part_1_2,
    fields[9] AS crm_cd, fields[10] AS crm_cd_desc, fields[11] AS mocodes, age AS vict_age,
    fields[13] AS vict_sex, fields[14] AS vict_descent, fields[15] AS premis_cd, fields[16] AS premis_desc,
    fields[17] AS weapon_used_cd, fields[18] AS weapon_desc, fields[19] AS status, fields[20] AS status_desc,
    fields[21] AS crm_cd_1, fields[22] AS crm_cd_2, fields[23] AS crm_cd_3, fields[24] AS crm_cd_4,
    fields[25] AS location, fields[26] AS cross_street, fields[27]::DOUBLE AS lat, fields[28]::DOUBLE AS lon
FROM records WHERE big AND fault IS NULL
