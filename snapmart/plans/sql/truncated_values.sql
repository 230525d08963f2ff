WITH t AS (
  SELECT unnest([
    {'f': 'vin_1_10', 'o': json_extract_string(value, '$.vin_1_10'), 'n': 10},
    {'f': 'county', 'o': json_extract_string(value, '$.county'), 'n': 100},
    {'f': 'city', 'o': json_extract_string(value, '$.city'), 'n': 100},
    {'f': 'state', 'o': json_extract_string(value, '$.state'), 'n': 2},
    {'f': 'make', 'o': json_extract_string(value, '$.make'), 'n': 100},
    {'f': 'model', 'o': json_extract_string(value, '$.model'), 'n': 100},
    {'f': 'ev_type', 'o': json_extract_string(value, '$.ev_type'), 'n': 50},
    {'f': 'cafv_type', 'o': json_extract_string(value, '$.cafv_type'), 'n': 100},
    {'f': 'electric_utility', 'o': json_extract_string(value, '$.electric_utility'), 'n': 200},
    {'f': 'zip_code', 'o': json_extract_string(value, '$.zip_code'), 'n': 10},
    {'f': 'census_tract_2020', 'o': json_extract_string(value, '$._2020_census_tract'), 'n': 20},
    {'f': 'socrata_id', 'o': json_extract_string(value, '$.socrata_id'), 'n': 50}
  ]) AS e FROM ev_raw_data)
SELECT e.f AS field_name, e.o AS original, left(e.o, e.n) AS kept, CAST(count(*) AS BIGINT) AS occurrences
FROM t WHERE length(e.o) > e.n GROUP BY ALL
