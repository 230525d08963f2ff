WITH per AS (
  SELECT n.el_batch_id, n.el_loaded_timestamp, n.batch_no,
    (SELECT count(*) FROM presence p WHERE p.batch_no = n.batch_no) AS present,
    (SELECT count(*) FROM presence p JOIN presence q ON p.dol_vehicle_id = q.dol_vehicle_id
       WHERE p.batch_no = n.batch_no AND q.batch_no = n.batch_no - 1) AS retained
  FROM batches n)
SELECT el_batch_id, el_loaded_timestamp, lag(el_batch_id) OVER (ORDER BY batch_no) AS previous_batch_id,
  CAST(present - retained AS BIGINT) AS added,
  CAST(coalesce(lag(present) OVER (ORDER BY batch_no), 0) - retained AS BIGINT) AS removed,
  CAST(retained AS BIGINT) AS retained
FROM per
