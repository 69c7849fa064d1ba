SELECT date_trunc('week', changed_at)::DATE AS week_start, coalesce(mo_group, 'UNKNOWN') AS mo_group,
    count(*) AS n_occurrences, count(DISTINCT update_id) AS n_filings
FROM (SELECT *, unnest(string_split(mocodes, ' ')) AS mo_code FROM updates WHERE change_type = 'NEW')
LEFT JOIN mo_codes USING (mo_code)
WHERE mo_code <> ''
GROUP BY 1, 2
