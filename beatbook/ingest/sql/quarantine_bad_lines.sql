SELECT file_name, line_no, fault AS reason, raw_line FROM records WHERE NOT big AND fault IS NOT NULL
UNION ALL
SELECT file_name, line_no,
    CASE WHEN raw_line = '' THEN 'blank' WHEN fields IS NULL THEN 'quoting' ELSE 'field_count' END, raw_line
FROM lines WHERE NOT big AND NOT is_header AND len(fields) IS DISTINCT FROM 28
