WITH figures AS (
    SELECT coalesce(COLUMNS(*)::VARCHAR, 'null')
    FROM (
        SELECT count(*) AS total,
            count(*) FILTER (fields[13] = 'F') AS females,
            count(*) FILTER (fields[13] = 'M') AS males,
            100 * (females + males) // nullif(total, 0) AS with_victim,
            100 - with_victim AS without_victim,
            sum(wide_age) FILTER (fields[13] = 'F') // count(wide_age) FILTER (fields[13] = 'F') AS female_age,
            sum(wide_age) FILTER (fields[13] = 'M') // count(wide_age) FILTER (fields[13] = 'M') AS male_age
        FROM records WHERE NOT big
    )
), dates AS (
    SELECT split_part(fields[2], ' ', 1) AS report_date, count(*) AS n
    FROM records WHERE NOT big AND fields[2] IS NOT NULL GROUP BY 1 ORDER BY n DESC, 1 LIMIT 10
)
SELECT unnest([1, 2, 3, 4, 5]) AS line_no, unnest([
    format('Total Crimes: {}, Females: {}, Males: {}', total, females, males),
    format('Crimes that had victims: {}%, Without: {}%', with_victim, without_victim),
    format('Average victim age of Females: {}, Males: {}', female_age, male_age),
    '',
    'Most Dangerous Dates']) AS line
FROM figures
UNION ALL
SELECT 5 + row_number() OVER (ORDER BY n DESC, report_date)::INT, format('({},{})', report_date, n) FROM dates
