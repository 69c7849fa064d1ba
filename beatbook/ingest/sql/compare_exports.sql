WITH value_sets AS (
    SELECT dr_no, position,
        list(DISTINCT value ORDER BY value) FILTER (NOT big) AS earlier,
        list(DISTINCT value ORDER BY value) FILTER (big) AS later
    FROM (SELECT big, fields[1] AS dr_no, unnest(range(28)) AS position, unnest(fields) AS value FROM records)
    WHERE dr_no IS NOT NULL GROUP BY ALL
), layout AS (
    SELECT row_number() OVER () - 1 AS position, column_name FROM (DESCRIBE incidents)
)
SELECT dr_no,
    CASE WHEN count(earlier) = 0 THEN 'added' WHEN count(later) = 0 THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN string_agg(column_name, ',' ORDER BY position) END AS changed_columns
FROM value_sets JOIN layout USING (position)
WHERE earlier IS DISTINCT FROM later
GROUP BY dr_no
