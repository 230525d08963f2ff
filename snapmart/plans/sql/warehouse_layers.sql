-- Bronze, silver, current and gold of the vehicle register over the landing
-- table ev_raw_data, written for DuckDB. Statements that state what a job
-- returns start from these common table expressions.
WITH bronze AS (
    SELECT
        md5(coalesce(CAST(dol_vehicle_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
            coalesce(el_batch_id, '_dbt_utils_surrogate_key_null_')) AS surrogate_key,
        *
    FROM (
        SELECT
            left(json_extract_string(value, '$.vin_1_10'), 10) AS vin_1_10,
            left(json_extract_string(value, '$.county'), 100) AS county,
            left(json_extract_string(value, '$.city'), 100) AS city,
            left(json_extract_string(value, '$.state'), 2) AS state,
            CAST(trim(json_extract_string(value, '$.model_year')) AS INTEGER) AS model_year,
            left(json_extract_string(value, '$.make'), 100) AS make,
            left(json_extract_string(value, '$.model'), 100) AS model,
            left(json_extract_string(value, '$.ev_type'), 50) AS ev_type,
            left(json_extract_string(value, '$.cafv_type'), 100) AS cafv_type,
            CAST(trim(json_extract_string(value, '$.electric_range')) AS INTEGER) AS electric_range,
            CAST(trim(json_extract_string(value, '$.dol_vehicle_id')) AS BIGINT) AS dol_vehicle_id,
            left(json_extract_string(value, '$.electric_utility'), 200) AS electric_utility,
            CAST(trim(json_extract_string(value, '$.legislative_district')) AS INTEGER) AS legislative_district,
            left(json_extract_string(value, '$.zip_code'), 10) AS zip_code,
            left(json_extract_string(value, '$._2020_census_tract'), 20) AS census_tract_2020,
            json_extract_string(value, '$.geocoded_column') AS geocoded_column,
            left(json_extract_string(value, '$.socrata_id'), 50) AS socrata_id,
            CAST(trim(json_extract_string(value, '$.socrata_updated_at')) AS BIGINT) AS socrata_updated_at,
            el_batch_id,
            el_loaded_timestamp,
            el_loaded_date,
            left(el_input_filename, 255) AS el_input_filename
        FROM ev_raw_data
    )
),
silver AS (
    SELECT * EXCLUDE (surrogate_key, rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY dol_vehicle_id
            ORDER BY socrata_updated_at DESC NULLS FIRST, el_loaded_timestamp DESC NULLS FIRST
        ) AS rn
        FROM bronze
    ) WHERE rn = 1
),
live AS (
    SELECT * FROM silver WHERE el_loaded_timestamp = (SELECT max(el_loaded_timestamp) FROM silver)
),
current_vehicles AS (
    SELECT
        dol_vehicle_id, vin_1_10,
        coalesce(nullif(county, ''), 'Unknown') AS county,
        coalesce(nullif(city, ''), 'Unknown') AS city,
        state, zip_code, legislative_district, census_tract_2020, model_year, make, model, ev_type,
        CASE cafv_type
            WHEN 'Clean Alternative Fuel Vehicle Eligible' THEN 'Eligible'
            WHEN 'Not eligible due to low battery range' THEN 'Not Eligible'
            ELSE 'Unknown' END AS cafv_type,
        electric_range, electric_utility,
        CAST(nullif(split_part(trim(replace(geocoded_column, 'POINT ', ''), '()'), ' ', 2), '') AS DECIMAL(18, 12)) AS latitude,
        CAST(nullif(split_part(trim(replace(geocoded_column, 'POINT ', ''), '()'), ' ', 1), '') AS DECIMAL(18, 12)) AS longitude
    FROM live
),
dim_location AS (
    SELECT
        md5(concat_ws('-',
            coalesce(county, '_dbt_utils_surrogate_key_null_'),
            coalesce(city, '_dbt_utils_surrogate_key_null_'),
            coalesce(state, '_dbt_utils_surrogate_key_null_'),
            coalesce(zip_code, '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(legislative_district AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            coalesce(census_tract_2020, '_dbt_utils_surrogate_key_null_'))) AS location_key,
        county, city, state, zip_code, legislative_district, census_tract_2020,
        max(latitude) AS latitude, max(longitude) AS longitude
    FROM current_vehicles
    GROUP BY county, city, state, zip_code, legislative_district, census_tract_2020
),
dim_vehicle AS (
    SELECT
        md5(concat_ws('-',
            coalesce(make, '_dbt_utils_surrogate_key_null_'),
            coalesce(model, '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(model_year AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            coalesce(ev_type, '_dbt_utils_surrogate_key_null_'),
            coalesce(cafv_type, '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(electric_range AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS vehicle_key,
        make, model, model_year, ev_type, cafv_type, electric_range
    FROM (SELECT DISTINCT make, model, model_year, ev_type, cafv_type, electric_range FROM current_vehicles)
),
dim_utility AS (
    SELECT md5(coalesce(electric_utility, '_dbt_utils_surrogate_key_null_')) AS utility_key, electric_utility
    FROM (SELECT DISTINCT electric_utility FROM current_vehicles)
),
fact AS (
    SELECT
        dol_vehicle_id, vin_1_10,
        md5(concat_ws('-',
            coalesce(county, '_dbt_utils_surrogate_key_null_'),
            coalesce(city, '_dbt_utils_surrogate_key_null_'),
            coalesce(state, '_dbt_utils_surrogate_key_null_'),
            coalesce(zip_code, '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(legislative_district AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            coalesce(census_tract_2020, '_dbt_utils_surrogate_key_null_'))) AS location_key,
        md5(concat_ws('-',
            coalesce(make, '_dbt_utils_surrogate_key_null_'),
            coalesce(model, '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(model_year AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            coalesce(ev_type, '_dbt_utils_surrogate_key_null_'),
            coalesce(cafv_type, '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(electric_range AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS vehicle_key,
        md5(coalesce(electric_utility, '_dbt_utils_surrogate_key_null_')) AS utility_key,
        1 AS registration_count
    FROM current_vehicles
),
star AS (
    SELECT
        f.dol_vehicle_id, f.vin_1_10, l.county, l.city, l.state, l.zip_code, l.legislative_district,
        l.census_tract_2020, l.latitude, l.longitude, v.make, v.model, v.model_year, v.ev_type, v.cafv_type,
        v.electric_range, u.electric_utility, f.registration_count
    FROM fact f
    JOIN dim_location l USING (location_key)
    JOIN dim_vehicle v USING (vehicle_key)
    JOIN dim_utility u USING (utility_key)
),
batches AS (
    SELECT el_batch_id, max(el_loaded_timestamp) AS el_loaded_timestamp,
           row_number() OVER (ORDER BY max(el_loaded_timestamp), el_batch_id) AS batch_no
    FROM ev_raw_data GROUP BY el_batch_id
),
presence AS (
    SELECT DISTINCT b.dol_vehicle_id, b.el_batch_id, n.batch_no
    FROM bronze b JOIN batches n USING (el_batch_id)
    WHERE b.dol_vehicle_id IS NOT NULL
)
