WITH versions AS (
    SELECT incidents AS version, count(*) AS copies FROM incidents GROUP BY ALL
)
SELECT version.*, sum(copies) OVER same_number::BIGINT AS n_rows, count(*) OVER same_number AS n_versions
FROM versions LEFT JOIN (SELECT DISTINCT date_rptd, reported FROM reports) AS days ON days.date_rptd = version.date_rptd
WINDOW same_number AS (PARTITION BY version.dr_no)
QUALIFY 1 = row_number() OVER (same_number ORDER BY reported DESC,
    version.date_rptd DESC, version.date_occ DESC, version.time_occ DESC, version.area DESC, version.area_name DESC,
    version.rpt_dist_no DESC, version.part_1_2 DESC, version.crm_cd DESC, version.crm_cd_desc DESC,
    version.mocodes DESC, version.vict_age DESC, version.vict_sex DESC, version.vict_descent DESC,
    version.premis_cd DESC, version.premis_desc DESC, version.weapon_used_cd DESC, version.weapon_desc DESC,
    version.status DESC, version.status_desc DESC, version.crm_cd_1 DESC, version.crm_cd_2 DESC,
    version.crm_cd_3 DESC, version.crm_cd_4 DESC, version.location DESC, version.cross_street DESC,
    version.lat DESC, version.lon DESC)
