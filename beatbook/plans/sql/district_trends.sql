WITH used AS (
    SELECT rpt_dist_no, date_diff('month', DATE '2020-01-01', day) AS t FROM reports WHERE day >= DATE '2020-01-01'
), series AS (
    SELECT rpt_dist_no, t, count(used.t) AS k
    FROM (
        SELECT rpt_dist_no, unnest(generate_series(0, (SELECT max(t) FROM used))) AS t
        FROM used WHERE rpt_dist_no IS NOT NULL GROUP BY rpt_dist_no
    ) LEFT JOIN used USING (rpt_dist_no, t)
    GROUP BY ALL
), kendall AS (
    SELECT rpt_dist_no, sum(sign(later.k - earlier.k))::BIGINT AS kendall_s
    FROM series AS earlier JOIN series AS later USING (rpt_dist_no) WHERE later.t >= earlier.t GROUP BY ALL
)
SELECT rpt_dist_no, sum(k)::BIGINT AS n, if(count(*) > 1, round(regr_slope(k, t), 6), NULL) AS slope, kendall_s
FROM series JOIN kendall USING (rpt_dist_no) GROUP BY ALL
