WITH endings AS (
    SELECT dr_no, changed_at AS ended_at, change_type <> 'WITHDRAWN' AND status <> 'UF' AS cleared
    FROM updates WHERE change_type = 'WITHDRAWN' OR status IN ('CA', 'CO', 'UF')
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at, update_id) = 1
), cases AS (
    SELECT area, cleared, (SELECT max(changed_at) FROM updates) AS feed_end, ended_at, changed_at AS filed_at
    FROM updates LEFT JOIN endings USING (dr_no) WHERE change_type = 'NEW'
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at, update_id) = 1
), followed AS (
    SELECT area, cleared,
        greatest(0, (epoch_us(coalesce(ended_at, feed_end)) - epoch_us(filed_at)) // 86400000000)::INT AS days
    FROM cases
), steps AS (
    SELECT area, days, (SELECT count(*) FROM followed WHERE area = ended.area AND days >= ended.days) AS n_open,
        count(*) AS n_cleared
    FROM followed AS ended WHERE area IS NOT NULL AND cleared GROUP BY area, days
)
SELECT *, 1 - product(1 - n_cleared / n_open) OVER (PARTITION BY area ORDER BY days) AS cleared_share FROM steps
