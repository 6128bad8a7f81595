SELECT ['year,format,category', 'year,format', 'year,category', 'year', 'format,category',
        'format', 'category', 'total'][grouping(year, format, category) + 1] AS grouped_by,
       year, format, category,
       sum(revenue_eur)::DOUBLE AS total_revenue,
       count(*) AS transactions,
       sum(quantity)::BIGINT AS units_sold,
       count(DISTINCT product_id) AS products_sold
FROM silver_sales
LEFT JOIN silver_stores USING (store_id)
LEFT JOIN silver_products USING (product_id)
GROUP BY CUBE (year, format, category)
HAVING count(*) > 0
