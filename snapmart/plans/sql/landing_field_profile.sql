-- One block per JSON key that bronze reads, with its text limit where it has one.
SELECT el_batch_id, field_name, CAST(rows AS BIGINT) AS rows, CAST(missing AS BIGINT) AS missing,
       CAST(json_null AS BIGINT) AS json_null, CAST(empty AS BIGINT) AS empty, CAST(blank AS BIGINT) AS blank,
       CAST(over_limit AS BIGINT) AS over_limit
FROM (
    SELECT el_batch_id, 'vin_1_10' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$.vin_1_10') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$.vin_1_10') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$.vin_1_10') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$.vin_1_10') <> '' AND regexp_matches(json_extract_string(value, '$.vin_1_10'), '^\s+$')) AS blank,
           count(*) FILTER (WHERE length(json_extract_string(value, '$.vin_1_10')) > 10) AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
    UNION ALL
    SELECT el_batch_id, 'county' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$.county') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$.county') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$.county') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$.county') <> '' AND regexp_matches(json_extract_string(value, '$.county'), '^\s+$')) AS blank,
           count(*) FILTER (WHERE length(json_extract_string(value, '$.county')) > 100) AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
    UNION ALL
    SELECT el_batch_id, 'city' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$.city') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$.city') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$.city') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$.city') <> '' AND regexp_matches(json_extract_string(value, '$.city'), '^\s+$')) AS blank,
           count(*) FILTER (WHERE length(json_extract_string(value, '$.city')) > 100) AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
    UNION ALL
    SELECT el_batch_id, 'state' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$.state') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$.state') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$.state') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$.state') <> '' AND regexp_matches(json_extract_string(value, '$.state'), '^\s+$')) AS blank,
           count(*) FILTER (WHERE length(json_extract_string(value, '$.state')) > 2) AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
    UNION ALL
    SELECT el_batch_id, 'model_year' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$.model_year') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$.model_year') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$.model_year') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$.model_year') <> '' AND regexp_matches(json_extract_string(value, '$.model_year'), '^\s+$')) AS blank,
           0 AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
    UNION ALL
    SELECT el_batch_id, 'make' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$.make') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$.make') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$.make') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$.make') <> '' AND regexp_matches(json_extract_string(value, '$.make'), '^\s+$')) AS blank,
           count(*) FILTER (WHERE length(json_extract_string(value, '$.make')) > 100) AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
    UNION ALL
    SELECT el_batch_id, 'model' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$.model') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$.model') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$.model') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$.model') <> '' AND regexp_matches(json_extract_string(value, '$.model'), '^\s+$')) AS blank,
           count(*) FILTER (WHERE length(json_extract_string(value, '$.model')) > 100) AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
    UNION ALL
    SELECT el_batch_id, 'ev_type' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$.ev_type') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$.ev_type') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$.ev_type') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$.ev_type') <> '' AND regexp_matches(json_extract_string(value, '$.ev_type'), '^\s+$')) AS blank,
           count(*) FILTER (WHERE length(json_extract_string(value, '$.ev_type')) > 50) AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
    UNION ALL
    SELECT el_batch_id, 'cafv_type' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$.cafv_type') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$.cafv_type') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$.cafv_type') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$.cafv_type') <> '' AND regexp_matches(json_extract_string(value, '$.cafv_type'), '^\s+$')) AS blank,
           count(*) FILTER (WHERE length(json_extract_string(value, '$.cafv_type')) > 100) AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
    UNION ALL
    SELECT el_batch_id, 'electric_range' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$.electric_range') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$.electric_range') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$.electric_range') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$.electric_range') <> '' AND regexp_matches(json_extract_string(value, '$.electric_range'), '^\s+$')) AS blank,
           0 AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
    UNION ALL
    SELECT el_batch_id, 'dol_vehicle_id' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$.dol_vehicle_id') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$.dol_vehicle_id') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$.dol_vehicle_id') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$.dol_vehicle_id') <> '' AND regexp_matches(json_extract_string(value, '$.dol_vehicle_id'), '^\s+$')) AS blank,
           0 AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
    UNION ALL
    SELECT el_batch_id, 'electric_utility' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$.electric_utility') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$.electric_utility') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$.electric_utility') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$.electric_utility') <> '' AND regexp_matches(json_extract_string(value, '$.electric_utility'), '^\s+$')) AS blank,
           count(*) FILTER (WHERE length(json_extract_string(value, '$.electric_utility')) > 200) AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
    UNION ALL
    SELECT el_batch_id, 'legislative_district' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$.legislative_district') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$.legislative_district') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$.legislative_district') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$.legislative_district') <> '' AND regexp_matches(json_extract_string(value, '$.legislative_district'), '^\s+$')) AS blank,
           0 AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
    UNION ALL
    SELECT el_batch_id, 'zip_code' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$.zip_code') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$.zip_code') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$.zip_code') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$.zip_code') <> '' AND regexp_matches(json_extract_string(value, '$.zip_code'), '^\s+$')) AS blank,
           count(*) FILTER (WHERE length(json_extract_string(value, '$.zip_code')) > 10) AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
    UNION ALL
    SELECT el_batch_id, '_2020_census_tract' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$._2020_census_tract') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$._2020_census_tract') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$._2020_census_tract') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$._2020_census_tract') <> '' AND regexp_matches(json_extract_string(value, '$._2020_census_tract'), '^\s+$')) AS blank,
           count(*) FILTER (WHERE length(json_extract_string(value, '$._2020_census_tract')) > 20) AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
    UNION ALL
    SELECT el_batch_id, 'geocoded_column' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$.geocoded_column') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$.geocoded_column') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$.geocoded_column') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$.geocoded_column') <> '' AND regexp_matches(json_extract_string(value, '$.geocoded_column'), '^\s+$')) AS blank,
           0 AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
    UNION ALL
    SELECT el_batch_id, 'socrata_id' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$.socrata_id') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$.socrata_id') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$.socrata_id') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$.socrata_id') <> '' AND regexp_matches(json_extract_string(value, '$.socrata_id'), '^\s+$')) AS blank,
           count(*) FILTER (WHERE length(json_extract_string(value, '$.socrata_id')) > 50) AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
    UNION ALL
    SELECT el_batch_id, 'socrata_updated_at' AS field_name, count(*) AS rows,
           count(*) FILTER (WHERE json_type(value, '$.socrata_updated_at') IS NULL) AS missing,
           count(*) FILTER (WHERE json_type(value, '$.socrata_updated_at') = 'NULL') AS json_null,
           count(*) FILTER (WHERE json_extract_string(value, '$.socrata_updated_at') = '') AS empty,
           count(*) FILTER (WHERE json_extract_string(value, '$.socrata_updated_at') <> '' AND regexp_matches(json_extract_string(value, '$.socrata_updated_at'), '^\s+$')) AS blank,
           0 AS over_limit
    FROM ev_raw_data GROUP BY el_batch_id
)
