SELECT state, county, electric_utility, CAST(sum(registration_count) AS BIGINT) AS registrations,
       sum(registration_count) / sum(sum(registration_count)) OVER (PARTITION BY state, county) AS county_share
FROM star GROUP BY state, county, electric_utility
