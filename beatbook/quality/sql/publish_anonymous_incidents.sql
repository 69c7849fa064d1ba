WITH finest AS (
    SELECT *, count(DISTINCT dr_no) OVER (PARTITION BY year_month, area, rpt_dist_no, sex, age_band) >= 5 AS at_0
    FROM reports
), by_victim AS (
    SELECT *, at_0 OR count(DISTINCT dr_no) OVER (PARTITION BY at_0, year_month, area, sex, age_band) >= 5 AS by_1
    FROM finest
), levelled AS (
    SELECT *, CASE WHEN at_0 THEN 0 WHEN by_1 THEN 1
        WHEN count(DISTINCT dr_no) OVER (PARTITION BY by_1, year_month, area) >= 5 THEN 2 ELSE 3 END AS level
    FROM by_victim
)
SELECT level, if(level < 3, year_month, NULL) AS year_month, if(level < 3, area, NULL) AS area,
    if(level < 1, rpt_dist_no, NULL) AS rpt_dist_no, if(level < 2, sex, NULL) AS sex,
    if(level < 2, age_band, NULL) AS age_band, crime_type
FROM levelled
