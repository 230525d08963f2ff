SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY i) AS INTEGER) AS position,
  c.fieldName AS field_name, c.dataTypeName AS data_type_name
FROM (SELECT file_name, unnest(columns) AS c, unnest(range(len(columns))) AS i FROM export_headers)
WHERE c.dataTypeName IS DISTINCT FROM 'meta_data'
