SELECT dataset, rows_in, null_key, failed_rule,
       rows_in - null_key - failed_rule - rows_out AS duplicates,
       rows_out, rows_in <> rows_out AS warning
FROM (
    SELECT 'sales' AS dataset, count(*) AS rows_in, count(*) - count(transaction_id) AS null_key,
           count(transaction_id) FILTER (revenue_eur IS NULL OR revenue_eur < 0) AS failed_rule,
           (SELECT count(*) FROM silver_sales) AS rows_out
    FROM sales_readings
    UNION ALL
    SELECT 'stores', count(*), count(*) - count(store_id), 0, count(DISTINCT store_id)
    FROM store_readings
    UNION ALL
    SELECT 'products', count(*), count(*) - count(product_id), 0, count(DISTINCT product_id)
    FROM product_readings
)
