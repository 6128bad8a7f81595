WITH sold AS (
    SELECT store_id, product_id, format, revenue_eur
    FROM silver_sales JOIN silver_stores USING (store_id) JOIN silver_products USING (product_id)
    WHERE format IS NOT NULL
), trading AS (
    SELECT format, store_id, count(*) OVER (PARTITION BY format) AS format_stores
    FROM sold
    GROUP BY format, store_id
), offered AS (
    SELECT format, product_id, count(DISTINCT store_id) AS selling_stores,
           sum(revenue_eur)::DOUBLE / count(DISTINCT store_id) AS revenue_per_selling_store
    FROM sold
    GROUP BY format, product_id
)
SELECT store_id, product_id, format, selling_stores, format_stores, revenue_per_selling_store
FROM trading JOIN offered USING (format) ANTI JOIN sold USING (store_id, product_id)
WHERE 2 * selling_stores >= format_stores
