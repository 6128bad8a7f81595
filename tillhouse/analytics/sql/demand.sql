-- The sales that show demand, each with the Monday of its week.
SELECT *, date_trunc('week', order_date)::DATE AS week
FROM silver_sales
WHERE order_date IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
