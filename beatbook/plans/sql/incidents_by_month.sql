SELECT year_month, count(*) AS n FROM reports WHERE year(day) < 2022 GROUP BY ALL
