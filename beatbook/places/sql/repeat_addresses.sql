SELECT row_number() OVER by_size AS rank, *, sum(n) OVER by_size / sum(n) OVER () AS cumulative_share
FROM (
    SELECT address, count(*) AS n, count(DISTINCT dr_no) AS n_reports, count(DISTINCT crm_cd) AS n_codes
    FROM reports WHERE address IS NOT NULL GROUP BY address
)
WINDOW by_size AS (ORDER BY n DESC, address)
QUALIFY n >= 2
