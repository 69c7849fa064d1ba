SELECT changed_at::DATE AS day, count(*) AS n_updates, sum(copies - 1)::BIGINT AS n_redelivered,
    count(*) FILTER (late > 3600) AS n_over_hour, count(*) FILTER (late > 86400) AS n_over_day,
    max(late) AS max_late_seconds
FROM (
    SELECT changed_at, count(*) AS copies,
        greatest(0, (epoch_us(max(changed_at) OVER (ORDER BY update_id)) - epoch_us(changed_at)) // 1000000) AS late
    FROM incident_updates GROUP BY update_id, changed_at
)
GROUP BY ALL
