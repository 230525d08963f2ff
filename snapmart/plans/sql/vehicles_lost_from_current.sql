SELECT s.dol_vehicle_id, s.el_batch_id AS winning_batch_id, s.socrata_updated_at AS winning_updated_at,
  CASE WHEN s.socrata_updated_at IS NULL THEN 'undated_version' ELSE 'older_version' END AS reason
FROM silver s
WHERE s.dol_vehicle_id IN (SELECT dol_vehicle_id FROM bronze WHERE dol_vehicle_id IS NOT NULL
                           AND el_loaded_timestamp = (SELECT max(el_loaded_timestamp) FROM silver))
  AND s.dol_vehicle_id NOT IN (SELECT dol_vehicle_id FROM current_vehicles WHERE dol_vehicle_id IS NOT NULL)
