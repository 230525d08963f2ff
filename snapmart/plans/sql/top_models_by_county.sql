SELECT * FROM (
  SELECT state, county, make, model, CAST(sum(registration_count) AS BIGINT) AS registrations,
         CAST(rank() OVER (PARTITION BY state, county ORDER BY sum(registration_count) DESC) AS INTEGER) AS rank
  FROM star GROUP BY state, county, make, model) WHERE rank <= 3
