-- The sound lines of store files, typed.
WITH lines AS (
    SELECT nullif(fields[list_position(names, 'store_id')], '') AS store_id,
           nullif(fields[list_position(names, 'store_name')], '') AS store_name,
           nullif(fields[list_position(names, 'city')], '') AS city,
           nullif(fields[list_position(names, 'format')], '') AS format,
           fields[list_position(names, 'opening_year')] AS opening_year,
           fields[list_position(names, 'floor_area_m2')] AS floor_area_m2,
           received_at, file_id, line_no
    FROM csv_data_lines
    WHERE dataset = 'stores' AND NOT malformed
)
SELECT store_id, store_name, city, format,
       try_cast(trunc(try_cast(regexp_extract(
           COLUMNS(['opening_year', 'floor_area_m2']),
           '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
       ) AS DECIMAL(38, 26))) AS INTEGER) AS "\0",
       received_at, file_id, line_no
FROM lines
