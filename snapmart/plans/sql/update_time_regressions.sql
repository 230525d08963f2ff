WITH per AS (
  SELECT dol_vehicle_id, el_batch_id, max(el_loaded_timestamp) AS ts, max(socrata_updated_at) AS u
  FROM bronze WHERE dol_vehicle_id IS NOT NULL GROUP BY ALL),
w AS (SELECT *, lag(el_batch_id) OVER (PARTITION BY dol_vehicle_id ORDER BY ts, el_batch_id) AS previous_batch_id,
             lag(u) OVER (PARTITION BY dol_vehicle_id ORDER BY ts, el_batch_id) AS previous_updated_at FROM per)
SELECT dol_vehicle_id, el_batch_id, previous_batch_id, previous_updated_at, u AS socrata_updated_at
FROM w WHERE u IS NOT NULL AND previous_updated_at IS NOT NULL AND u < previous_updated_at
