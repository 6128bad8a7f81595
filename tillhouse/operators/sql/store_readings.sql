-- Every raw store row with its typed values, and the row as delivered beside them.
SELECT nullif(store_id, '') AS store_id,
       nullif(store_name, '') AS store_name,
       nullif(city, '') AS city,
       nullif(format, '') AS format,
       try_cast(trunc(try_cast(opening_year_number AS DECIMAL(38, 26))) AS INTEGER)
           AS opening_year,
       try_cast(trunc(try_cast(floor_area_m2_number AS DECIMAL(38, 26))) AS INTEGER)
           AS floor_area_m2,
       received_at,
       delivered
FROM (
    SELECT *, delivered,
           regexp_extract(
               COLUMNS(['opening_year', 'floor_area_m2']),
               '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
           ) AS "\0_number"
    FROM raw_stores AS delivered
)
