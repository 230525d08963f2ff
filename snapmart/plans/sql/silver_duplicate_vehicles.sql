SELECT dol_vehicle_id, CAST(count(*) AS BIGINT) AS occurrences FROM silver
WHERE dol_vehicle_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
