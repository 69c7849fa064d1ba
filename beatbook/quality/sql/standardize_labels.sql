WITH main_labels AS (
    SELECT field, code, label
    FROM (
        SELECT unnest([1, 2, 3, 4, 5]) AS field,
            unnest([area, crm_cd, premis_cd, weapon_used_cd, status]) AS code,
            unnest([area_name, crm_cd_desc, premis_desc, weapon_desc, status_desc]) AS label
        FROM incidents
    )
    WHERE label IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY field, code ORDER BY count(*) DESC, label) = 1
)
SELECT * REPLACE (
    coalesce((SELECT label FROM main_labels WHERE field = 1 AND code = area), area_name) AS area_name,
    coalesce((SELECT label FROM main_labels WHERE field = 2 AND code = crm_cd), crm_cd_desc) AS crm_cd_desc,
    coalesce((SELECT label FROM main_labels WHERE field = 3 AND code = premis_cd), premis_desc) AS premis_desc,
    coalesce((SELECT label FROM main_labels WHERE field = 4 AND code = weapon_used_cd), weapon_desc) AS weapon_desc,
    coalesce((SELECT label FROM main_labels WHERE field = 5 AND code = status), status_desc) AS status_desc)
FROM incidents
