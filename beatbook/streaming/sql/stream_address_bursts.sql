WITH filings AS (
    SELECT trim(regexp_replace(upper(location), ' +', ' ', 'g'), ' ') AS address, changed_at,
        changed_at - INTERVAL 48 HOURS >= lag(changed_at) OVER (PARTITION BY address ORDER BY changed_at) AS after_lull
    FROM updates WHERE change_type = 'NEW' AND address <> ''
)
SELECT address, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS n
FROM (SELECT *, count(*) FILTER (after_lull) OVER (PARTITION BY address ORDER BY changed_at) AS burst FROM filings)
GROUP BY address, burst HAVING n >= 3
