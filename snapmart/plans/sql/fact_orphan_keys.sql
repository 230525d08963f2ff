SELECT dol_vehicle_id, 'location_key' AS key_column, location_key AS key_value FROM fact
WHERE location_key IS NOT NULL AND location_key NOT IN (SELECT location_key FROM dim_location WHERE location_key IS NOT NULL)
UNION ALL
SELECT dol_vehicle_id, 'vehicle_key', vehicle_key FROM fact
WHERE vehicle_key IS NOT NULL AND vehicle_key NOT IN (SELECT vehicle_key FROM dim_vehicle WHERE vehicle_key IS NOT NULL)
UNION ALL
SELECT dol_vehicle_id, 'utility_key', utility_key FROM fact
WHERE utility_key IS NOT NULL AND utility_key NOT IN (SELECT utility_key FROM dim_utility WHERE utility_key IS NOT NULL)
