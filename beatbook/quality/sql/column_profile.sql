WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM incidents) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT column_name, count(name) - count(value) AS n_null, count(DISTINCT value) AS n_distinct,
    if(is_text, count(*) FILTER (trim(value, ' ') = ''), NULL) AS n_blank,
    max(length(value)) FILTER (is_text)::INT AS max_length,
    min(TRY_CAST(value AS DOUBLE)) FILTER (NOT is_text AND value NOT LIKE '%nan') AS min_value,
    max(TRY_CAST(value AS DOUBLE)) FILTER (NOT is_text AND value NOT LIKE '%nan') AS max_value
FROM (SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE incidents))
LEFT JOIN cells ON name = column_name
GROUP BY column_name, is_text
