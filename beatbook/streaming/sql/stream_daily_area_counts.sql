SELECT changed_at::DATE AS day, area, count(*) AS n, count(*) FILTER (weapon_desc <> 'None') AS n_armed
FROM updates WHERE change_type = 'NEW' AND area IS NOT NULL GROUP BY ALL
