SELECT make, CAST(sum(registration_count) AS BIGINT) AS registrations, CAST(count(DISTINCT model) AS BIGINT) AS models FROM star GROUP BY ALL
