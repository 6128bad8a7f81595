SELECT transaction_id, order_date, store_id, store_name, product_id, product_name, category,
       is_private_label, quantity, revenue_eur, payment_method
FROM enrich_sales
