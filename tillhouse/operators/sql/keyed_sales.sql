SELECT * FROM typed_sales WHERE transaction_id IS NOT NULL
