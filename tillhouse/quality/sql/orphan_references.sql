SELECT dimension, missing_id,
       count(*) AS transactions,
       sum(revenue_eur)::DOUBLE AS total_revenue,
       min(order_date) AS first_date,
       max(order_date) AS last_date
FROM (
    SELECT 'store' AS dimension, store_id AS missing_id, revenue_eur, order_date
    FROM silver_sales ANTI JOIN silver_stores USING (store_id)
    UNION ALL
    SELECT 'product', product_id, revenue_eur, order_date
    FROM silver_sales ANTI JOIN silver_products USING (product_id)
)
GROUP BY dimension, missing_id
