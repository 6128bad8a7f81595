WITH dated AS (SELECT * FROM silver_sales WHERE order_date IS NOT NULL)
SELECT product_id, product_name, category,
       if(count(order_date) = 0, 'never_sold', 'stopped') AS status,
       max(order_date) AS last_sale_date,
       ((SELECT max(order_date) FROM dated) - max(order_date))::INTEGER AS days_idle,
       coalesce(sum(revenue_eur), 0)::DOUBLE AS total_revenue
FROM silver_products LEFT JOIN dated USING (product_id)
GROUP BY product_id, product_name, category
HAVING days_idle IS NULL OR days_idle > 90
