SELECT state, CAST(sum(registration_count) AS BIGINT) AS registrations,
  CAST(count(*) FILTER (WHERE latitude IS NOT NULL) AS BIGINT) AS with_location
FROM star WHERE state IS NULL OR state <> 'WA' GROUP BY ALL
