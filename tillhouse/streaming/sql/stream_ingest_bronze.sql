SELECT dataset, received_at::DATE AS arrival_date,
       count(DISTINCT file_id) AS files,
       count(*) AS row_count,
       count(*) FILTER (malformed) AS malformed_rows
FROM csv_data_lines
WHERE dataset IN ('stores', 'products', 'sales')
GROUP BY ALL
