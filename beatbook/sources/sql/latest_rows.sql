-- Each report number's most recently reported stored row; among equals the greatest, with null lowest.
SELECT DISTINCT ON (dr_no) * EXCLUDE (reported)
FROM incidents LEFT JOIN (SELECT DISTINCT date_rptd, reported FROM reports) USING (date_rptd)
ORDER BY dr_no, reported DESC,
    date_rptd DESC, date_occ DESC, time_occ DESC, area DESC, area_name DESC, rpt_dist_no DESC, part_1_2 DESC,
    crm_cd DESC, crm_cd_desc DESC, mocodes DESC, vict_age DESC, vict_sex DESC, vict_descent DESC, premis_cd DESC,
    premis_desc DESC, weapon_used_cd DESC, weapon_desc DESC, status DESC, status_desc DESC, crm_cd_1 DESC,
    crm_cd_2 DESC, crm_cd_3 DESC, crm_cd_4 DESC, location DESC, cross_street DESC, lat DESC, lon DESC
