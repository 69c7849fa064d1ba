WITH versions AS (
    SELECT * EXCLUDE (change_type, wins) FROM updates WHERE change_type <> 'WITHDRAWN'
    UNION ALL BY NAME
    SELECT * FROM latest_rows WHERE dr_no IN (SELECT dr_no FROM updates)
), cells AS (
    SELECT update_id, dr_no, changed_at, column_name, text, NULL::DOUBLE AS number
    FROM versions UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        COLUMNS(* EXCLUDE (update_id, dr_no, changed_at, time_occ, part_1_2, vict_age, lat, lon))))
    UNION ALL
    SELECT update_id, dr_no, changed_at, column_name, NULL, number
    FROM versions UNPIVOT INCLUDE NULLS (number FOR column_name IN (time_occ, part_1_2, vict_age, lat, lon))
)
SELECT update_id, dr_no, changed_at, column_name, lag(text) OVER in_time AS old_text, text AS new_text,
    lag(number) OVER in_time AS old_number, number AS new_number
FROM cells
WINDOW in_time AS (PARTITION BY dr_no, column_name ORDER BY changed_at NULLS FIRST, update_id)
QUALIFY row_number() OVER in_time > 1 AND (old_text IS DISTINCT FROM text OR old_number IS DISTINCT FROM number)
