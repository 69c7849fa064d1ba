SELECT year_month, age_band, count(*) AS n FROM reports WHERE year(day) < 2022 AND vict_age > 0 GROUP BY ALL
