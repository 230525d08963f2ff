WITH survival_counts AS (
    SELECT p.el_batch_id, count(*) AS vehicles,
           count(*) FILTER (WHERE p.dol_vehicle_id IN (SELECT dol_vehicle_id FROM current_vehicles)) AS still_live
    FROM presence p GROUP BY p.el_batch_id
)
SELECT s.el_batch_id, b.el_loaded_timestamp, CAST(b.batch_no AS INTEGER) AS batch_no,
       CAST(s.vehicles AS BIGINT) AS vehicles, CAST(s.still_live AS BIGINT) AS still_live,
       s.still_live / s.vehicles AS survival_share
FROM survival_counts s JOIN batches b USING (el_batch_id)
