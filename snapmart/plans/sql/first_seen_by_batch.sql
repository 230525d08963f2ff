WITH firsts AS (SELECT dol_vehicle_id, min(batch_no) AS first_no FROM presence GROUP BY ALL)
SELECT n.el_batch_id, n.el_loaded_timestamp,
  CAST((SELECT count(*) FROM firsts f WHERE f.first_no = n.batch_no) AS BIGINT) AS new_vehicles,
  CAST((SELECT count(*) FROM presence p JOIN firsts f USING (dol_vehicle_id)
        WHERE p.batch_no = n.batch_no AND f.first_no < n.batch_no
          AND NOT EXISTS (SELECT 1 FROM presence q WHERE q.dol_vehicle_id = p.dol_vehicle_id AND q.batch_no = n.batch_no - 1)) AS BIGINT) AS returning_vehicles,
  CAST((SELECT count(*) FROM presence p WHERE p.batch_no = n.batch_no) AS BIGINT) AS present_vehicles
FROM batches n
