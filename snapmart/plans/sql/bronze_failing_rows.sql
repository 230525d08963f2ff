WITH d AS (SELECT dol_vehicle_id, el_batch_id FROM bronze GROUP BY ALL HAVING count(*) > 1),
f AS (
  SELECT b.surrogate_key, b.dol_vehicle_id, b.el_batch_id, list_sort(list_filter([
    CASE WHEN b.dol_vehicle_id IS NULL THEN 'not_null:dol_vehicle_id' END,
    CASE WHEN b.el_batch_id IS NULL THEN 'not_null:el_batch_id' END,
    CASE WHEN b.vin_1_10 IS NULL THEN 'not_null:vin_1_10' END,
    CASE WHEN b.model_year IS NULL THEN 'not_null:model_year' END,
    CASE WHEN b.make IS NULL THEN 'not_null:make' END,
    CASE WHEN b.ev_type IS NULL THEN 'not_null:ev_type' END,
    CASE WHEN b.state IS NULL THEN 'not_null:state' END,
    CASE WHEN b.ev_type IS NOT NULL AND b.ev_type NOT IN ('Battery Electric Vehicle (BEV)', 'Plug-in Hybrid Electric Vehicle (PHEV)') THEN 'accepted_values:ev_type' END,
    CASE WHEN EXISTS (SELECT 1 FROM d WHERE d.dol_vehicle_id IS NOT DISTINCT FROM b.dol_vehicle_id
                      AND d.el_batch_id IS NOT DISTINCT FROM b.el_batch_id) THEN 'unique_combination' END
  ], lambda x: x IS NOT NULL)) AS failed_rules
  FROM bronze b)
SELECT * FROM f WHERE len(failed_rules) > 0
