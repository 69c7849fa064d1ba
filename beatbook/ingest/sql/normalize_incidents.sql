SELECT dr_no AS id, year(day)::INT AS year, month(day)::INT AS month, day(day)::INT AS day, hour, crime_type,
    vict_age AS age, coalesce(vict_sex, 'X') AS sex, coalesce(weapon_desc, 'None') AS weapon
FROM reports
