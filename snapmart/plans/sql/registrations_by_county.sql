SELECT state, county, CAST(sum(registration_count) AS BIGINT) AS registrations FROM star GROUP BY ALL
