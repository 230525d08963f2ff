SELECT el_batch_id, any_value(el_input_filename) AS el_input_filename,
  max(el_loaded_timestamp) AS el_loaded_timestamp, max(el_loaded_date) AS el_loaded_date,
  CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT dol_vehicle_id) AS BIGINT) AS vehicle_count,
  CAST(count(dol_vehicle_id) - count(DISTINCT dol_vehicle_id) AS BIGINT) AS repeated_vehicle_rows,
  CAST(count(*) FILTER (WHERE socrata_updated_at IS NULL) AS BIGINT) AS null_update_rows
FROM bronze GROUP BY el_batch_id
