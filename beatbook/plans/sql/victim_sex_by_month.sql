SELECT year_month, sex, count(*) AS n FROM reports WHERE year(day) < 2022 AND sex IS NOT NULL GROUP BY ALL
