WITH tested AS (
    SELECT file_id, column_position, value,
           regexp_full_match(value, '[+-]?[0-9]+') AS is_whole,
           regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
           regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value >= '0001'
               AND try_cast(value AS DATE) IS NOT NULL AS is_date
    FROM csv_values
)
SELECT file_id, column_position, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(is_whole AND try_cast(value AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_whole AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(is_number) THEN 'double'
            WHEN bool_and(is_date) THEN 'date'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(value) AS filled
FROM csv_columns LEFT JOIN tested USING (file_id, column_position)
GROUP BY file_id, column_position, column_name
