SELECT filing.update_id, filing.dr_no, filing.area, filing.changed_at AS filed_at,
    min(clearance.changed_at) AS cleared_at
FROM updates AS filing
LEFT JOIN (SELECT * FROM updates WHERE status IN ('CA', 'CO')) AS clearance
    ON clearance.dr_no = filing.dr_no
    AND clearance.changed_at BETWEEN filing.changed_at AND filing.changed_at + INTERVAL 168 HOURS
WHERE filing.change_type = 'NEW' AND filing.status = 'OP'
GROUP BY ALL
