WITH subjects AS (
    SELECT 'table' AS scope, 'sales' AS subject, count(*) AS row_count,
           max(received_at) AS latest_received
    FROM silver_sales
    UNION ALL
    SELECT 'table', 'stores', count(*), max(received_at) FROM silver_stores
    UNION ALL
    SELECT 'table', 'products', count(*), max(received_at) FROM silver_products
    UNION ALL
    SELECT 'store', store_id, count(transaction_id), max(sale.received_at)
    FROM silver_stores LEFT JOIN silver_sales AS sale USING (store_id)
    GROUP BY store_id
)
SELECT *,
       (DATE '2025-02-01' - latest_received::DATE)::INTEGER AS age_days,
       CASE WHEN row_count = 0 THEN 'NO_DATA' WHEN age_days > 7 THEN 'STALE' ELSE 'FRESH' END
           AS status
FROM subjects
