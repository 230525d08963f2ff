WITH h AS (SELECT file_name, [c.fieldName FOR c IN columns IF c.dataTypeName IS DISTINCT FROM 'meta_data'] AS names FROM export_headers)
SELECT r.file_name, r.row_index, CAST(8 + len(h.names) AS INTEGER) AS expected_cells, CAST(len(r.cells) AS INTEGER) AS actual_cells,
  list_filter(h.names, lambda x, i: i > greatest(len(r.cells) - 8, 0)) AS missing_fields
FROM export_rows r JOIN h USING (file_name)
WHERE 8 + len(h.names) <> len(r.cells)
