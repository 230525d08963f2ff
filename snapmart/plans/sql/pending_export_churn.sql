WITH h AS (SELECT file_name, [c.fieldName FOR c IN columns IF c.dataTypeName IS DISTINCT FROM 'meta_data'] AS names FROM export_headers),
fv AS (SELECT DISTINCT r.file_name, CAST(trim(r.cells[8 + list_position(h.names, 'dol_vehicle_id')]) AS BIGINT) AS v
       FROM export_rows r JOIN h USING (file_name)
       WHERE list_position(h.names, 'dol_vehicle_id') IS NOT NULL AND list_position(h.names, 'dol_vehicle_id') <= len(r.cells) - 8),
ref AS (SELECT DISTINCT dol_vehicle_id AS v FROM bronze WHERE dol_vehicle_id IS NOT NULL
        AND el_loaded_timestamp = (SELECT max(el_loaded_timestamp) FROM ev_raw_data))
SELECT h.file_name,
  CAST((SELECT count(*) FROM fv WHERE fv.file_name = h.file_name AND fv.v IS NOT NULL AND fv.v NOT IN (SELECT v FROM ref)) AS BIGINT) AS added,
  CAST((SELECT count(*) FROM ref WHERE ref.v NOT IN (SELECT v FROM fv WHERE fv.file_name = h.file_name AND fv.v IS NOT NULL)) AS BIGINT) AS removed,
  CAST((SELECT count(*) FROM fv WHERE fv.file_name = h.file_name AND fv.v IN (SELECT v FROM ref)) AS BIGINT) AS retained
FROM h
