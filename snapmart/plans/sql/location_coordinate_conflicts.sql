WITH pts AS (
  SELECT DISTINCT l.location_key, c.latitude, c.longitude
  FROM current_vehicles c JOIN dim_location l
    ON c.county IS NOT DISTINCT FROM l.county AND c.city IS NOT DISTINCT FROM l.city
   AND c.state IS NOT DISTINCT FROM l.state AND c.zip_code IS NOT DISTINCT FROM l.zip_code
   AND c.legislative_district IS NOT DISTINCT FROM l.legislative_district
   AND c.census_tract_2020 IS NOT DISTINCT FROM l.census_tract_2020
  WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL)
SELECT l.location_key, CAST(count(*) AS BIGINT) AS points, l.latitude, l.longitude,
  bool_or(p.latitude = l.latitude AND p.longitude = l.longitude) AS real_point
FROM dim_location l JOIN pts p USING (location_key)
GROUP BY l.location_key, l.latitude, l.longitude HAVING count(*) >= 2
