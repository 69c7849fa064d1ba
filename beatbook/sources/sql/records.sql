-- The lines that are records, with the fields that the reports use.
SELECT *,
    CASE WHEN regexp_full_match(split_part(fields[2], ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN try_strptime(split_part(fields[2], ' ', 1), '%m/%d/%Y')::DATE END AS reported,
    CASE WHEN regexp_full_match(split_part(fields[3], ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN try_strptime(split_part(fields[3], ' ', 1), '%m/%d/%Y')::DATE END AS occurred,
    CASE WHEN regexp_full_match(fields[4], '-?[0-9]{1,9}') THEN fields[4]::INT // 100 END AS hour,
    CASE WHEN regexp_full_match(fields[12], '-?[0-9]{1,9}') THEN fields[12]::INT END AS age,
    CASE WHEN regexp_full_match(fields[4], '-?[0-9]+') THEN TRY_CAST(fields[4] AS BIGINT) // 100 END AS wide_hour,
    CASE WHEN regexp_full_match(fields[12], '-?[0-9]+') THEN TRY_CAST(fields[12] AS BIGINT) END AS wide_age,
    CASE WHEN fields[1] IS NULL OR fields[2] IS NULL OR fields[3] IS NULL OR fields[10] IS NULL OR fields[12] IS NULL
            THEN 'missing'
        WHEN NOT regexp_full_match(fields[4], '-?[0-9]{1,9}') OR NOT regexp_full_match(fields[8], '-?[0-9]{1,9}')
            OR age IS NULL
            OR NOT regexp_full_match(fields[27], '-?[0-9]{1,9}(\.[0-9]+)?')
            OR NOT regexp_full_match(fields[28], '-?[0-9]{1,9}(\.[0-9]+)?') THEN 'number'
        WHEN reported IS NULL OR occurred IS NULL THEN 'date' END AS fault
FROM lines
WHERE NOT is_header AND len(fields) = 28
