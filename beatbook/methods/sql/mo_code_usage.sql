SELECT mo_code, mo_codes.mo_code IS NOT NULL AS listed, mo_desc, mo_group,
    count(dr_no) AS n_occurrences, count(DISTINCT dr_no) AS n_reports
FROM (SELECT * FROM (SELECT dr_no, unnest(string_split(mocodes, ' ')) AS mo_code FROM incidents) WHERE mo_code <> '')
FULL JOIN mo_codes USING (mo_code)
GROUP BY ALL
