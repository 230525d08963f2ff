WITH f AS (SELECT el_input_filename, count(DISTINCT el_batch_id) AS batches,
             min(el_loaded_timestamp) AS first_loaded, max(el_loaded_timestamp) AS last_loaded
           FROM ev_raw_data GROUP BY ALL HAVING count(DISTINCT el_batch_id) >= 2),
sigs AS (SELECT el_input_filename, el_batch_id, list_sort(list(value)) AS texts
         FROM ev_raw_data WHERE el_input_filename IN (SELECT el_input_filename FROM f) GROUP BY ALL)
SELECT f.el_input_filename, CAST(f.batches AS BIGINT) AS batches, f.first_loaded, f.last_loaded,
  (SELECT count(DISTINCT texts) = 1 FROM sigs s WHERE s.el_input_filename = f.el_input_filename) AS same_rows
FROM f
