SELECT DISTINCT dr_no, min(dr_no) OVER (PARTITION BY day, address, time_occ, crm_cd, vict_age, vict_sex) AS first_dr_no
FROM reports
WHERE day IS NOT NULL AND address IS NOT NULL AND time_occ IS NOT NULL AND crm_cd IS NOT NULL
QUALIFY dr_no <> first_dr_no
