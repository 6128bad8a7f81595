SELECT category, year, month,
       sum(if(is_private_label, revenue_eur, 0))::DOUBLE AS private_revenue,
       sum(if(NOT is_private_label, revenue_eur, 0))::DOUBLE AS branded_revenue,
       sum(if(is_private_label IS NULL, revenue_eur, 0))::DOUBLE AS unknown_revenue,
       private_revenue / nullif(private_revenue + branded_revenue, 0) AS private_share
FROM silver_sales LEFT JOIN silver_products USING (product_id)
GROUP BY category, year, month
