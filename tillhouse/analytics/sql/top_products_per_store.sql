SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY sum(revenue_eur) DESC, product_id))::INT
           AS sort_position,
       product_id, product_name,
       sum(revenue_eur)::DOUBLE AS total_revenue,
       sum(quantity)::BIGINT AS units_sold,
       total_revenue / nullif(sum(sum(revenue_eur)) OVER (PARTITION BY store_id), 0) AS store_share
FROM silver_sales LEFT JOIN silver_products USING (product_id)
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY store_id, product_id, product_name
QUALIFY sort_position <= 10
