WITH cells AS (
    SELECT *, regexp_full_match(value, '-?[0-9]+') AS whole, regexp_full_match(value, '-?[0-9]+\.[0-9]+') AS fractional
    FROM (SELECT unnest(range(28)) AS position, unnest(fields) AS value FROM records WHERE NOT big)
), layout AS (
    SELECT (row_number() OVER () - 1)::INT AS position, column_name FROM (DESCRIBE incidents)
)
SELECT position, column_name,
    CASE WHEN count(value) = 0 OR bool_or(NOT whole AND NOT fractional) THEN 'string'
        WHEN bool_or(fractional OR (whole AND TRY_CAST(value AS BIGINT) IS NULL)) THEN 'double'
        WHEN bool_or(whole AND TRY_CAST(value AS INT) IS NULL) THEN 'bigint'
        ELSE 'int' END AS inferred_type,
    count(cells.position) - count(value) AS n_null,
    count(*) FILTER (whole) AS n_integer,
    count(*) FILTER (fractional) AS n_decimal,
    count(*) FILTER (NOT whole AND NOT fractional) AS n_text,
    count(*) FILTER (whole AND value LIKE '0_%') AS n_zero_padded
FROM layout LEFT JOIN cells USING (position)
GROUP BY position, column_name
