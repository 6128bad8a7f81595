WITH headers AS (
    SELECT file_id, fields FROM csv_lines WHERE is_header AND len(fields) > 0
), counts AS (
    SELECT file_id, count(*) AS data_lines, count(*) FILTER (malformed) AS bad_lines
    FROM csv_data_lines
    GROUP BY file_id
)
SELECT file_id, dataset,
       array_to_string(fields, '|') AS column_names,
       coalesce(len(fields), 0)::INTEGER AS column_count,
       coalesce(data_lines, 0) AS row_count,
       coalesce(bad_lines, 0) AS malformed_rows,
       if(data_lines > 0, nullif(first_value(file_id) OVER copies, file_id), NULL) AS copy_of
FROM csv_files LEFT JOIN headers USING (file_id) LEFT JOIN counts USING (file_id)
WINDOW copies AS (PARTITION BY dataset, file_text ORDER BY received_at, file_id)
