SELECT *, first_value(label) OVER by_use AS main_label, first_value(n) OVER by_use AS n_main
FROM (
    SELECT *, count(*) AS n
    FROM (
        SELECT unnest(['area', 'crm_cd', 'premis_cd', 'weapon_used_cd', 'status']) AS field,
            unnest([area, crm_cd, premis_cd, weapon_used_cd, status]) AS code,
            unnest([area_name, crm_cd_desc, premis_desc, weapon_desc, status_desc]) AS label
        FROM incidents
    )
    WHERE code IS NOT NULL AND label IS NOT NULL GROUP BY ALL
)
WINDOW by_use AS (PARTITION BY field, code ORDER BY n DESC, label)
QUALIFY label <> main_label
