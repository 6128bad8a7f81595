WITH readings AS (
    SELECT 'sales' AS dataset, to_json(reading) AS typed FROM sales_readings AS reading
    UNION ALL
    SELECT 'stores', to_json(reading) FROM store_readings AS reading
    UNION ALL
    SELECT 'products', to_json(reading) FROM product_readings AS reading
), profiled AS (
    SELECT table_name[5:] AS dataset, column_name
    FROM information_schema.columns
    WHERE table_name IN ('raw_sales', 'raw_stores', 'raw_products') AND data_type = 'VARCHAR'
), counts AS (
    SELECT dataset, column_name,
           nullif(typed -> 'delivered' ->> column_name, '') AS value,
           (typed ->> column_name) IS NULL AS is_lost,
           count(typed) AS times
    FROM profiled LEFT JOIN readings USING (dataset)
    GROUP BY ALL
)
SELECT dataset, column_name,
       sum(times)::BIGINT AS row_count,
       coalesce(sum(times) FILTER (value IS NULL), 0)::BIGINT AS missing,
       coalesce(sum(times) FILTER (value IS NOT NULL AND is_lost), 0)::BIGINT AS unreadable,
       count(value) AS distinct_values,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY times DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(times) FILTER (value IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY dataset, column_name
