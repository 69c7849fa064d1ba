WITH cells AS (
    SELECT file_name, line_no, unnest(fields) AS value, unnest([
        'dr_no', 'date_rptd', 'date_occ', 'time_occ', 'area', 'area_name', 'rpt_dist_no', 'part_1_2', 'crm_cd',
        'crm_cd_desc', 'mocodes', 'vict_age', 'vict_sex', 'vict_descent', 'premis_cd', 'premis_desc',
        'weapon_used_cd', 'weapon_desc', 'status', 'status_desc', 'crm_cd_1', 'crm_cd_2', 'crm_cd_3', 'crm_cd_4',
        'location', 'cross_street', 'lat', 'lon'
    ]) AS column_name
    FROM records WHERE NOT big
), types AS (
    SELECT column_name,
        CASE WHEN NOT bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'string'
            WHEN bool_or(contains(value, '.') OR TRY_CAST(value AS BIGINT) IS NULL) THEN 'double'
            WHEN bool_or(TRY_CAST(value AS INT) IS NULL) THEN 'bigint' ELSE 'int' END AS stored_type
    FROM cells WHERE value IS NOT NULL GROUP BY column_name
)
SELECT file_name, line_no, column_name, stored_type,
    CASE WHEN stored_type IN ('int', 'bigint') THEN value::BIGINT END AS integer_value,
    CASE WHEN stored_type = 'double' THEN value::DOUBLE END AS double_value,
    CASE WHEN stored_type = 'string' THEN value END AS text_value
FROM cells JOIN types USING (column_name) WHERE value IS NOT NULL
