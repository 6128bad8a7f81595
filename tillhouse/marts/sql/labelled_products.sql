SELECT product_id, product_name AS product, category, price_eur AS price,
       total_revenue AS revenue, units_sold AS sold
FROM revenue_by_product
