SELECT legislative_district, CAST(sum(registration_count) AS BIGINT) AS registrations,
  CAST(count(DISTINCT zip_code) AS BIGINT) AS zip_codes FROM star GROUP BY ALL
