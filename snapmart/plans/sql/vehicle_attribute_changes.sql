WITH change_versions AS (
    SELECT dol_vehicle_id, el_batch_id, vin_1_10, county, city, state, zip_code, legislative_district, census_tract_2020, model_year, make, model, ev_type, cafv_type, electric_range, electric_utility, geocoded_column, max(el_loaded_timestamp) AS loaded_at
    FROM bronze WHERE dol_vehicle_id IS NOT NULL
    GROUP BY dol_vehicle_id, el_batch_id, vin_1_10, county, city, state, zip_code, legislative_district, census_tract_2020, model_year, make, model, ev_type, cafv_type, electric_range, electric_utility, geocoded_column
),
change_single AS (
    SELECT * FROM change_versions
    QUALIFY count(*) OVER (PARTITION BY dol_vehicle_id, el_batch_id) = 1
),
change_pairs AS (
    SELECT *, lag(el_batch_id) OVER w AS previous_batch_id,
           lag(vin_1_10) OVER w AS p_vin_1_10,
           lag(county) OVER w AS p_county,
           lag(city) OVER w AS p_city,
           lag(state) OVER w AS p_state,
           lag(zip_code) OVER w AS p_zip_code,
           lag(legislative_district) OVER w AS p_legislative_district,
           lag(census_tract_2020) OVER w AS p_census_tract_2020,
           lag(model_year) OVER w AS p_model_year,
           lag(make) OVER w AS p_make,
           lag(model) OVER w AS p_model,
           lag(ev_type) OVER w AS p_ev_type,
           lag(cafv_type) OVER w AS p_cafv_type,
           lag(electric_range) OVER w AS p_electric_range,
           lag(electric_utility) OVER w AS p_electric_utility,
           lag(geocoded_column) OVER w AS p_geocoded_column
    FROM change_single
    WINDOW w AS (PARTITION BY dol_vehicle_id ORDER BY loaded_at, el_batch_id)
    QUALIFY previous_batch_id IS NOT NULL
)
SELECT * FROM (
    SELECT dol_vehicle_id, el_batch_id, previous_batch_id, 'vin_1_10' AS field_name,
           CAST(p_vin_1_10 AS VARCHAR) AS old_value, CAST(vin_1_10 AS VARCHAR) AS new_value
    FROM change_pairs WHERE p_vin_1_10 IS DISTINCT FROM vin_1_10
    UNION ALL
    SELECT dol_vehicle_id, el_batch_id, previous_batch_id, 'county' AS field_name,
           CAST(p_county AS VARCHAR) AS old_value, CAST(county AS VARCHAR) AS new_value
    FROM change_pairs WHERE p_county IS DISTINCT FROM county
    UNION ALL
    SELECT dol_vehicle_id, el_batch_id, previous_batch_id, 'city' AS field_name,
           CAST(p_city AS VARCHAR) AS old_value, CAST(city AS VARCHAR) AS new_value
    FROM change_pairs WHERE p_city IS DISTINCT FROM city
    UNION ALL
    SELECT dol_vehicle_id, el_batch_id, previous_batch_id, 'state' AS field_name,
           CAST(p_state AS VARCHAR) AS old_value, CAST(state AS VARCHAR) AS new_value
    FROM change_pairs WHERE p_state IS DISTINCT FROM state
    UNION ALL
    SELECT dol_vehicle_id, el_batch_id, previous_batch_id, 'zip_code' AS field_name,
           CAST(p_zip_code AS VARCHAR) AS old_value, CAST(zip_code AS VARCHAR) AS new_value
    FROM change_pairs WHERE p_zip_code IS DISTINCT FROM zip_code
    UNION ALL
    SELECT dol_vehicle_id, el_batch_id, previous_batch_id, 'legislative_district' AS field_name,
           CAST(p_legislative_district AS VARCHAR) AS old_value, CAST(legislative_district AS VARCHAR) AS new_value
    FROM change_pairs WHERE p_legislative_district IS DISTINCT FROM legislative_district
    UNION ALL
    SELECT dol_vehicle_id, el_batch_id, previous_batch_id, 'census_tract_2020' AS field_name,
           CAST(p_census_tract_2020 AS VARCHAR) AS old_value, CAST(census_tract_2020 AS VARCHAR) AS new_value
    FROM change_pairs WHERE p_census_tract_2020 IS DISTINCT FROM census_tract_2020
    UNION ALL
    SELECT dol_vehicle_id, el_batch_id, previous_batch_id, 'model_year' AS field_name,
           CAST(p_model_year AS VARCHAR) AS old_value, CAST(model_year AS VARCHAR) AS new_value
    FROM change_pairs WHERE p_model_year IS DISTINCT FROM model_year
    UNION ALL
    SELECT dol_vehicle_id, el_batch_id, previous_batch_id, 'make' AS field_name,
           CAST(p_make AS VARCHAR) AS old_value, CAST(make AS VARCHAR) AS new_value
    FROM change_pairs WHERE p_make IS DISTINCT FROM make
    UNION ALL
    SELECT dol_vehicle_id, el_batch_id, previous_batch_id, 'model' AS field_name,
           CAST(p_model AS VARCHAR) AS old_value, CAST(model AS VARCHAR) AS new_value
    FROM change_pairs WHERE p_model IS DISTINCT FROM model
    UNION ALL
    SELECT dol_vehicle_id, el_batch_id, previous_batch_id, 'ev_type' AS field_name,
           CAST(p_ev_type AS VARCHAR) AS old_value, CAST(ev_type AS VARCHAR) AS new_value
    FROM change_pairs WHERE p_ev_type IS DISTINCT FROM ev_type
    UNION ALL
    SELECT dol_vehicle_id, el_batch_id, previous_batch_id, 'cafv_type' AS field_name,
           CAST(p_cafv_type AS VARCHAR) AS old_value, CAST(cafv_type AS VARCHAR) AS new_value
    FROM change_pairs WHERE p_cafv_type IS DISTINCT FROM cafv_type
    UNION ALL
    SELECT dol_vehicle_id, el_batch_id, previous_batch_id, 'electric_range' AS field_name,
           CAST(p_electric_range AS VARCHAR) AS old_value, CAST(electric_range AS VARCHAR) AS new_value
    FROM change_pairs WHERE p_electric_range IS DISTINCT FROM electric_range
    UNION ALL
    SELECT dol_vehicle_id, el_batch_id, previous_batch_id, 'electric_utility' AS field_name,
           CAST(p_electric_utility AS VARCHAR) AS old_value, CAST(electric_utility AS VARCHAR) AS new_value
    FROM change_pairs WHERE p_electric_utility IS DISTINCT FROM electric_utility
    UNION ALL
    SELECT dol_vehicle_id, el_batch_id, previous_batch_id, 'geocoded_column' AS field_name,
           CAST(p_geocoded_column AS VARCHAR) AS old_value, CAST(geocoded_column AS VARCHAR) AS new_value
    FROM change_pairs WHERE p_geocoded_column IS DISTINCT FROM geocoded_column
)
