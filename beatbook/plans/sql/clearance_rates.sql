SELECT area, coalesce(category, 'UNKNOWN') AS category, count(*) AS n,
    count(*) FILTER (status IN ('CA', 'CO')) AS n_cleared,
    count(*) FILTER (status = 'CA') AS n_arrest,
    count(*) FILTER (status = 'UF') AS n_unfounded,
    n_cleared / nullif(n - n_unfounded, 0) AS clearance_rate
FROM incidents LEFT JOIN crime_codes USING (crm_cd)
WHERE area IS NOT NULL
GROUP BY 1, 2
