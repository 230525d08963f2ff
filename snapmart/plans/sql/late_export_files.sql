SELECT file_name,
  strptime(regexp_extract(file_name, '_([0-9]{8}_[0-9]{6})\.json$', 1), '%Y%m%d_%H%M%S') AS file_time,
  (SELECT max(el_loaded_timestamp) FROM ev_raw_data) AS newest_loaded,
  coalesce((SELECT max(el_loaded_timestamp) FROM ev_raw_data) IS NOT NULL AND
    strptime(regexp_extract(file_name, '_([0-9]{8}_[0-9]{6})\.json$', 1), '%Y%m%d_%H%M%S') <= (SELECT max(el_loaded_timestamp) FROM ev_raw_data), false) AS late
FROM export_headers
