SELECT count(*) AS total,
    count(*) FILTER (sex = 'F') AS females,
    count(*) FILTER (sex = 'M') AS males,
    100 * (females + males) // nullif(total, 0) AS pct_with_victim,
    100 - pct_with_victim AS pct_without_victim,
    trunc(avg(vict_age) FILTER (sex IS NOT NULL))::BIGINT AS mean_age,
    sum(vict_age)::BIGINT // nullif(females + males, 0) AS mean_age_legacy,
    trunc(avg(vict_age) FILTER (sex = 'F'))::BIGINT AS mean_age_female,
    trunc(avg(vict_age) FILTER (sex = 'M'))::BIGINT AS mean_age_male
FROM reports
