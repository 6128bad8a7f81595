-- The fields of each file's header.
SELECT file_id, dataset, generate_subscripts(fields, 1)::INTEGER AS column_position,
       unnest(fields) AS column_name
FROM csv_lines
WHERE is_header
