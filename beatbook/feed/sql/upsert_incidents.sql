SELECT * FROM incidents WHERE dr_no NOT IN (SELECT dr_no FROM updates)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, change_type, wins) FROM updates WHERE wins AND change_type <> 'WITHDRAWN'
