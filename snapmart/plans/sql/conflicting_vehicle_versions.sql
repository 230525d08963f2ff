SELECT dol_vehicle_id, el_batch_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (vin_1_10, county, city, state, model_year, make, model, ev_type, cafv_type, electric_range,
    dol_vehicle_id, electric_utility, legislative_district, zip_code, census_tract_2020, geocoded_column,
    socrata_id, socrata_updated_at)) AS BIGINT) AS versions
FROM bronze WHERE dol_vehicle_id IS NOT NULL GROUP BY dol_vehicle_id, el_batch_id
HAVING versions >= 2
