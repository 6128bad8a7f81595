SELECT product_id, product_name, category,
       price_eur::DOUBLE AS price_eur,
       sum(revenue_eur)::DOUBLE AS total_revenue,
       sum(quantity)::BIGINT AS units_sold,
       row_number() OVER (ORDER BY sum(revenue_eur) DESC, product_id) AS sort_position
FROM silver_sales LEFT JOIN silver_products USING (product_id)
GROUP BY product_id, product_name, category, price_eur
