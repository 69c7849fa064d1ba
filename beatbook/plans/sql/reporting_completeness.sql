SELECT *, sum(n) OVER (PARTITION BY year_month ORDER BY lag_months)::BIGINT AS n_known,
    n_known / sum(n) OVER (PARTITION BY year_month) AS known_share
FROM (
    SELECT year_month, date_diff('month', day, reported)::INT AS lag_months, count(*) AS n
    FROM reports WHERE reported >= day GROUP BY ALL
)
