-- The non-empty fields of the data lines that are not malformed.
SELECT *
FROM (
    SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS column_position,
           unnest(fields) AS value
    FROM csv_data_lines
    WHERE NOT malformed
)
WHERE value <> ''
