SELECT code, crm_cd_desc AS description, n_any, n_main, (n_any - n_main) / n_any AS hidden_share
FROM (
    SELECT code, count(*) AS n_any, count(*) FILTER (code = crm_cd) AS n_main
    FROM (SELECT crm_cd, unnest(list_distinct([crm_cd, crm_cd_1, crm_cd_2, crm_cd_3, crm_cd_4])) AS code FROM incidents)
    GROUP BY code
) LEFT JOIN crime_codes ON crm_cd = code
