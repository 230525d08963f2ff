SELECT l.*, CAST(count(*) AS BIGINT) AS registrations
FROM dim_location l JOIN fact f USING (location_key) GROUP BY ALL
