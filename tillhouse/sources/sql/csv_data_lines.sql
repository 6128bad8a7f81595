-- The lines after the header, each with the header's lowered names.
SELECT file_id, line.dataset, line.received_at, line.line_no, line.fields,
       [translate(name, capitals, lower(capitals)) FOR name IN header.fields] AS names,
       len(line.fields) = 0 OR len(line.fields) <> len(header.fields) AS malformed
FROM csv_lines AS line JOIN csv_lines AS header USING (file_id) CROSS JOIN spellings
WHERE header.is_header AND NOT line.is_header
