WITH m AS (SELECT make, model_year, CAST(sum(registration_count) AS BIGINT) AS registrations
           FROM star WHERE model_year IS NOT NULL GROUP BY ALL)
SELECT y.make, y.model_year, y.registrations, CAST(y.registrations - p.registrations AS BIGINT) AS change,
       100.0 * (y.registrations - p.registrations) / p.registrations AS pct_change
FROM m y LEFT JOIN m p ON p.make IS NOT DISTINCT FROM y.make AND p.model_year = y.model_year - 1
