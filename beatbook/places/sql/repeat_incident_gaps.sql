SELECT *, lag(dr_no) OVER in_turn AS previous_dr_no, (day - lag(day) OVER in_turn)::INT AS gap_days,
    count(*) OVER past_year AS n_past_year
FROM (SELECT DISTINCT address, day, dr_no FROM reports WHERE address IS NOT NULL AND day IS NOT NULL)
WINDOW in_turn AS (PARTITION BY address ORDER BY day, dr_no),
    past_year AS (
        PARTITION BY address ORDER BY day RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
