WITH RECURSIVE used AS (
    SELECT DISTINCT dr_no, crm_cd, rpt_dist_no, day, codes FROM reports WHERE len(codes) >= 4
), links AS (
    SELECT DISTINCT a.dr_no, b.dr_no AS other
    FROM used AS a JOIN used AS b USING (crm_cd, rpt_dist_no)
    WHERE a.dr_no <> b.dr_no AND abs(a.day - b.day) <= 14
        AND 4 * len(list_intersect(a.codes, b.codes)) >= 3 * len(list_distinct(a.codes || b.codes))
), reached AS (
    SELECT dr_no, dr_no AS origin FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (dr_no)
)
SELECT dr_no, min(origin) AS series_id, count(*) AS series_size FROM reached GROUP BY dr_no
