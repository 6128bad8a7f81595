SELECT file_id, line_no,
       nullif(fields[list_position(names, 'transaction_id')], '') AS transaction_id,
       nullif(fields[list_position(names, 'order_date')], '') AS order_date,
       nullif(fields[list_position(names, 'store_id')], '') AS store_id,
       nullif(fields[list_position(names, 'product_id')], '') AS product_id,
       nullif(fields[list_position(names, 'quantity')], '') AS quantity,
       nullif(fields[list_position(names, 'unit_price_eur')], '') AS unit_price_eur,
       nullif(fields[list_position(names, 'discount_pct')], '') AS discount_pct,
       nullif(fields[list_position(names, 'revenue_eur')], '') AS revenue_eur,
       nullif(fields[list_position(names, 'payment_method')], '') AS payment_method,
       malformed
FROM csv_data_lines
WHERE dataset = 'sales'
