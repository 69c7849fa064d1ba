WITH states AS (
    SELECT dr_no, changed_at, update_id, if(change_type = 'WITHDRAWN', change_type, status) AS state FROM updates
), runs AS (
    SELECT dr_no, state, min(place) AS place, min(changed_at) AS valid_from, count(*) AS n_updates
    FROM (
        SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY changed_at, update_id) AS place,
            place - row_number() OVER (PARTITION BY dr_no, state ORDER BY changed_at, update_id) AS run
        FROM states
    )
    GROUP BY dr_no, state, run
)
SELECT dr_no, row_number() OVER in_time::INT AS version, state, valid_from,
    lead(valid_from) OVER in_time AS valid_to, n_updates
FROM runs WINDOW in_time AS (PARTITION BY dr_no ORDER BY place)
