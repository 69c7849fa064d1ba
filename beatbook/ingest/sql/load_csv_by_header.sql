WITH named AS (
    SELECT *, list_transform(fields, lambda field: translate(lower(coalesce(field, '')), ' -', '__')) AS own_names
    FROM lines WHERE NOT big
), headed AS (
    SELECT *, min(line_no) OVER in_file AS header_line,
        list_transform(first(own_names) OVER in_file, lambda name, i: if(i = 1, ltrim(name, chr(65279)), name)) AS names
    FROM named WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
), ambiguous AS (
    SELECT file_name FROM (SELECT file_name, unnest(names) AS name FROM headed WHERE line_no = header_line)
    WHERE name IN (SELECT column_name FROM (DESCRIBE incidents)) GROUP BY file_name, name HAVING count(*) > 1
)
SELECT file_name, line_no,
    fields[list_position(names, 'dr_no')] AS dr_no,
    fields[list_position(names, 'date_rptd')] AS date_rptd,
    fields[list_position(names, 'date_occ')] AS date_occ,
    fields[list_position(names, 'time_occ')] AS time_occ,
    fields[list_position(names, 'area')] AS area,
    fields[list_position(names, 'area_name')] AS area_name,
    fields[list_position(names, 'rpt_dist_no')] AS rpt_dist_no,
    fields[list_position(names, 'part_1_2')] AS part_1_2,
    fields[list_position(names, 'crm_cd')] AS crm_cd,
    fields[list_position(names, 'crm_cd_desc')] AS crm_cd_desc,
    fields[list_position(names, 'mocodes')] AS mocodes,
    fields[list_position(names, 'vict_age')] AS vict_age,
    fields[list_position(names, 'vict_sex')] AS vict_sex,
    fields[list_position(names, 'vict_descent')] AS vict_descent,
    fields[list_position(names, 'premis_cd')] AS premis_cd,
    fields[list_position(names, 'premis_desc')] AS premis_desc,
    fields[list_position(names, 'weapon_used_cd')] AS weapon_used_cd,
    fields[list_position(names, 'weapon_desc')] AS weapon_desc,
    fields[list_position(names, 'status')] AS status,
    fields[list_position(names, 'status_desc')] AS status_desc,
    fields[list_position(names, 'crm_cd_1')] AS crm_cd_1,
    fields[list_position(names, 'crm_cd_2')] AS crm_cd_2,
    fields[list_position(names, 'crm_cd_3')] AS crm_cd_3,
    fields[list_position(names, 'crm_cd_4')] AS crm_cd_4,
    fields[list_position(names, 'location')] AS location,
    fields[list_position(names, 'cross_street')] AS cross_street,
    fields[list_position(names, 'lat')] AS lat,
    fields[list_position(names, 'lon')] AS lon
FROM headed ANTI JOIN ambiguous USING (file_name)
WHERE list_contains(names, 'dr_no') AND line_no > header_line AND len(fields) = len(names) AND own_names <> names
