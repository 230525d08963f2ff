SELECT dol_vehicle_id, el_batch_id, CAST(count(*) AS BIGINT) AS occurrences
FROM bronze GROUP BY ALL HAVING count(*) > 1
