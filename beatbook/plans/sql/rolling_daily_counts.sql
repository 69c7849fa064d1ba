WITH counts AS (
    SELECT area, day, count(*) AS k FROM reports WHERE area IS NOT NULL AND day IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT area, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM counts GROUP BY area
)
SELECT area, day, coalesce(k, 0) AS n,
    coalesce(sum(k) OVER (days ROWS 6 PRECEDING), 0)::BIGINT AS n_7,
    coalesce(sum(k) OVER (days ROWS 27 PRECEDING), 0)::BIGINT AS n_28,
    coalesce(sum(k) OVER (days ROWS BETWEEN 55 PRECEDING AND 28 PRECEDING), 0)::BIGINT AS n_prior_28
FROM grid LEFT JOIN counts USING (area, day)
WINDOW days AS (PARTITION BY area ORDER BY day)
