SELECT sale.* EXCLUDE (payment_method, ingested_at),
       store.* EXCLUDE (store_id, received_at, ingested_at)
FROM clean_sales AS sale
LEFT JOIN clean_stores AS store ON store.store_id = sale.store_id
