SELECT date_trunc('week', order_date)::DATE AS week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY sum(revenue_eur) DESC, product_id))::INT
           AS sort_position,
       product_id, product_name,
       sum(revenue_eur)::DOUBLE AS total_revenue
FROM silver_sales LEFT JOIN silver_products USING (product_id)
WHERE order_date IS NOT NULL AND product_id IS NOT NULL
GROUP BY week_start, product_id, product_name
QUALIFY sort_position <= 10
