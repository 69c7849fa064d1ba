SELECT grouping(area, crime_type, year)::INT AS level, area, crime_type, year,
    count(*) AS n, count(DISTINCT dr_no) AS n_reports, count(weapon) AS n_armed
FROM (SELECT *, year(day)::INT AS year FROM reports)
GROUP BY CUBE (area, crime_type, year)
HAVING n > 0
