SELECT sale.* EXCLUDE (payment_method, ingested_at),
       product.* EXCLUDE (product_id, received_at, ingested_at)
FROM clean_sales AS sale
LEFT JOIN clean_products AS product ON product.product_id = sale.product_id
