WITH diff_pair AS (
    SELECT
        (SELECT el_batch_id FROM batches WHERE batch_no = (SELECT max(batch_no) FROM batches) - 1) AS previous_id,
        (SELECT el_batch_id FROM batches WHERE batch_no = (SELECT max(batch_no) FROM batches)) AS current_id
),
diff_flags AS (
    SELECT p.dol_vehicle_id,
           max(CASE WHEN p.el_batch_id = d.previous_id THEN 1 ELSE 0 END) AS in_previous,
           max(CASE WHEN p.el_batch_id = d.current_id THEN 1 ELSE 0 END) AS in_current
    FROM presence p, diff_pair d
    WHERE p.el_batch_id = d.previous_id OR p.el_batch_id = d.current_id
    GROUP BY p.dol_vehicle_id
)
SELECT dol_vehicle_id,
       CASE WHEN in_previous = 0 THEN 'added' WHEN in_current = 0 THEN 'removed' ELSE 'retained' END AS status
FROM diff_flags
