SELECT dol_vehicle_id, el_batch_id AS winning_batch_id, el_loaded_timestamp AS winning_loaded_timestamp
FROM silver WHERE el_loaded_timestamp < (SELECT max(el_loaded_timestamp) FROM silver)
