SELECT y.model_year, y.registrations,
       CAST(y.registrations - p.registrations AS BIGINT) AS change,
       100.0 * (y.registrations - p.registrations) / p.registrations AS pct_change
FROM (SELECT model_year, CAST(sum(registration_count) AS BIGINT) AS registrations FROM star
      WHERE model_year IS NOT NULL GROUP BY ALL) y
LEFT JOIN (SELECT model_year, CAST(sum(registration_count) AS BIGINT) AS registrations FROM star
      WHERE model_year IS NOT NULL GROUP BY ALL) p ON p.model_year = y.model_year - 1
