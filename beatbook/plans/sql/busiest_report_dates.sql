SELECT basis, row_number() OVER (PARTITION BY basis ORDER BY n DESC, report_date)::INT AS rank, report_date, n
FROM (
    SELECT basis, split_part(date_rptd, ' ', 1) AS report_date, count(*) AS n
    FROM (SELECT *, unnest(['all', 'armed']) AS basis FROM incidents)
    WHERE date_rptd IS NOT NULL AND (basis = 'all' OR weapon_used_cd IS NOT NULL)
    GROUP BY ALL
)
QUALIFY rank <= 10
