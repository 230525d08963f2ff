SELECT * FROM (
  SELECT make, model, CAST(sum(registration_count) AS BIGINT) AS registrations,
         CAST(rank() OVER (ORDER BY sum(registration_count) DESC) AS INTEGER) AS rank,
         sum(registration_count) / (SELECT sum(registration_count) FROM star) AS share
  FROM star GROUP BY ALL) WHERE rank <= 10
