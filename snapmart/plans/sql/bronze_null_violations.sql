SELECT column_name, CAST(failures AS BIGINT) AS failures FROM (
  SELECT 'dol_vehicle_id' AS column_name, count(*) FILTER (WHERE dol_vehicle_id IS NULL) AS failures FROM bronze UNION ALL
  SELECT 'el_batch_id', count(*) FILTER (WHERE el_batch_id IS NULL) FROM bronze UNION ALL
  SELECT 'vin_1_10', count(*) FILTER (WHERE vin_1_10 IS NULL) FROM bronze UNION ALL
  SELECT 'model_year', count(*) FILTER (WHERE model_year IS NULL) FROM bronze UNION ALL
  SELECT 'make', count(*) FILTER (WHERE make IS NULL) FROM bronze UNION ALL
  SELECT 'ev_type', count(*) FILTER (WHERE ev_type IS NULL) FROM bronze UNION ALL
  SELECT 'state', count(*) FILTER (WHERE state IS NULL) FROM bronze)
