SELECT make, model_year, CAST(count(*) AS BIGINT) AS vehicles,
  CAST(count(*) FILTER (WHERE electric_range > 0) AS BIGINT) AS researched,
  avg(electric_range) FILTER (WHERE electric_range > 0) AS avg_range,
  min(electric_range) FILTER (WHERE electric_range > 0) AS min_range,
  max(electric_range) FILTER (WHERE electric_range > 0) AS max_range
FROM current_vehicles GROUP BY ALL
