SELECT s.state, s.county, s.city, CAST(sum(s.registration_count) AS BIGINT) AS registrations,
       CAST(count(DISTINCT f.location_key) AS BIGINT) AS locations
FROM star s JOIN fact f USING (dol_vehicle_id) GROUP BY ALL
