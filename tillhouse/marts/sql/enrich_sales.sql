SELECT sale.* EXCLUDE (received_at),
       store.* EXCLUDE (store_id, received_at, ingested_at),
       product.* EXCLUDE (product_id, received_at, ingested_at)
FROM clean_sales AS sale
LEFT JOIN clean_stores AS store ON store.store_id = sale.store_id
LEFT JOIN clean_products AS product ON product.product_id = sale.product_id
