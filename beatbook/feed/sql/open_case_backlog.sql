WITH days AS (
    SELECT unnest(generate_series(min(changed_at)::DATE - 1, max(changed_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM updates
), winners AS (
    SELECT day, dr_no, area, status, change_type FROM days JOIN updates ON changed_at::DATE <= day
    QUALIFY row_number() OVER (PARTITION BY day, dr_no ORDER BY changed_at DESC, update_id DESC) = 1
), cases AS (
    SELECT day, dr_no, area FROM winners WHERE status = 'OP' AND change_type <> 'WITHDRAWN' AND area IS NOT NULL
    UNION
    SELECT day, dr_no, area
    FROM (SELECT day, dr_no, area FROM days, incidents WHERE status = 'OP' AND area IS NOT NULL)
    ANTI JOIN winners USING (day, dr_no)
), compared AS (
    SELECT area, day, is_open, was_open
    FROM (SELECT *, true AS is_open FROM cases)
    FULL JOIN (SELECT day + 1 AS day, dr_no, area, true AS was_open FROM cases) USING (day, dr_no, area)
)
SELECT area, day, count(is_open) AS n_open, count(is_open) FILTER (was_open IS NULL) AS n_entered,
    count(was_open) FILTER (is_open IS NULL) AS n_left
FROM (SELECT * FROM (SELECT DISTINCT area FROM cases), days) LEFT JOIN compared USING (area, day)
WHERE day > (SELECT min(day) FROM days)
GROUP BY area, day
