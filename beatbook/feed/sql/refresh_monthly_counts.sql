SELECT year_month, crime_type, count(*) FILTER (was) AS n_before, count(*) FILTER (stays) AS n_after
FROM (
    SELECT year_month, crime_type, true AS was, dr_no NOT IN (SELECT dr_no FROM updates) AS stays FROM reports
    UNION ALL
    SELECT strftime(try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y'), '%Y-%m'), crm_cd_desc, false, true
    FROM updates
    WHERE wins AND change_type <> 'WITHDRAWN'
        AND regexp_full_match(split_part(date_occ, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
)
WHERE year_month IS NOT NULL AND crime_type IS NOT NULL
GROUP BY ALL
