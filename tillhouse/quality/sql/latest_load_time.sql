SELECT 'sales' AS dataset, count(*) AS row_count, max(ingested_at) AS latest_load FROM silver_sales
UNION ALL
SELECT 'stores', count(*), max(ingested_at) FROM silver_stores
UNION ALL
SELECT 'products', count(*), max(ingested_at) FROM silver_products
