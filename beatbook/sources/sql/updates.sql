-- The change feed without redeliveries, marking each report's winning update.
SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY changed_at DESC, update_id DESC) = 1 AS wins
FROM (SELECT DISTINCT * FROM incident_updates)
