SELECT row_number() OVER (ORDER BY count(*) DESC, crime_type)::INT AS rank, crime_type, count(*) AS n
FROM (
    SELECT crm_cd_desc AS crime_type FROM incidents WHERE dr_no NOT IN (SELECT dr_no FROM updates)
    UNION ALL
    SELECT crm_cd_desc FROM updates WHERE wins AND change_type <> 'WITHDRAWN'
)
WHERE crime_type IS NOT NULL
GROUP BY crime_type QUALIFY rank <= 10
