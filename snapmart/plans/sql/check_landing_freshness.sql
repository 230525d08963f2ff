SELECT max(el_loaded_timestamp) AS max_loaded_timestamp,
  CAST(floor(epoch_us(TIMESTAMP '2025-09-01 00:00:00' - max(el_loaded_timestamp)) / 1000000) AS BIGINT) AS age_seconds,
  CASE WHEN max(el_loaded_timestamp) IS NOT NULL
        AND TIMESTAMP '2025-09-01 00:00:00' - max(el_loaded_timestamp) <= INTERVAL 30 DAYS THEN 'pass' ELSE 'fail' END AS status
FROM ev_raw_data
