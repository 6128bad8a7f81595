SELECT category,
       sum(revenue_eur)::DOUBLE AS total_revenue,
       sum(quantity)::BIGINT AS units_sold,
       count(DISTINCT product_id) AS products_sold,
       row_number() OVER (ORDER BY sum(revenue_eur) DESC, category) AS sort_position
FROM silver_sales LEFT JOIN silver_products USING (product_id)
GROUP BY category
