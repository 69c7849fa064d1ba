SELECT period_start, area, count(*) AS n, count(DISTINCT weapon_desc) AS n_weapons
FROM (
    SELECT area, weapon_desc,
        time_bucket(INTERVAL 6 HOURS, changed_at) - to_hours(unnest([0, 6, 12, 18])) AS period_start
    FROM updates WHERE change_type = 'NEW' AND area IS NOT NULL AND weapon_desc <> 'None'
)
GROUP BY ALL
