-- Descriptions are free wording and are left out.
SELECT 'retail' AS schema_name, 'sales' AS table_name, 'data_engineer' AS reader_roles,
       count(*) AS row_count
FROM silver_sales
UNION ALL
SELECT 'retail', 'stores', 'data_analyst,data_engineer,logistics', count(*) FROM silver_stores
UNION ALL
SELECT 'products', 'products', 'category_manager,data_analyst,data_engineer', count(*)
FROM silver_products
UNION ALL
SELECT 'analytics', mart,
       if(mart = 'revenue_by_product', 'category_manager,', '')
           || 'data_analyst,data_engineer,management',
       row_count
FROM build_gold
