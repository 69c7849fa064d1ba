SELECT area, day, n, total / 28 AS baseline_mean, sqrt(28 * squares - total * total) / 28 AS baseline_sd
FROM (
    SELECT *, coalesce(sum(n) OVER baseline, 0) AS total, coalesce(sum(n * n) OVER baseline, 0) AS squares
    FROM (SELECT area, day, count(*) AS n FROM reports WHERE area IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
    WINDOW baseline AS (
        PARTITION BY area ORDER BY day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
WHERE n >= 5 AND 28 * n - total > 3 * sqrt(28 * squares - total * total)
