SELECT delivered.order_date AS raw_value, count(*) AS row_count, order_date,
       year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month
FROM sales_readings
GROUP BY ALL
