WITH cols AS (
  SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY i) AS INTEGER) AS position, c.fieldName AS field_name
  FROM (SELECT file_name, unnest(columns) AS c, unnest(range(len(columns))) AS i FROM export_headers)
  WHERE c.dataTypeName IS DISTINCT FROM 'meta_data'),
pairs AS (SELECT file_name, lag(file_name) OVER (ORDER BY file_name) AS previous_file FROM export_headers),
n AS (SELECT p.file_name, p.previous_file, c.field_name, c.position FROM pairs p JOIN cols c USING (file_name) WHERE p.previous_file IS NOT NULL),
o AS (SELECT p.file_name, p.previous_file, c.field_name, c.position FROM pairs p JOIN cols c ON c.file_name = p.previous_file)
SELECT coalesce(n.file_name, o.file_name) AS file_name, coalesce(n.previous_file, o.previous_file) AS previous_file,
  coalesce(n.field_name, o.field_name) AS field_name,
  CASE WHEN o.position IS NULL THEN 'added' WHEN n.position IS NULL THEN 'removed' ELSE 'moved' END AS change,
  o.position AS old_position, n.position AS new_position
FROM n FULL OUTER JOIN o ON n.file_name = o.file_name AND n.field_name = o.field_name
WHERE o.position IS DISTINCT FROM n.position
