-- The lines of both exports, with their unquoted fields if they are well formed.
SELECT *,
    starts_with(raw_line, 'DR_NO,') AS is_header,
    CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"]*),)*') THEN list_transform(
        regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), ''))
    END AS fields
FROM (SELECT false AS big, * FROM incident_lines UNION ALL SELECT true, * FROM incident_lines_big)
