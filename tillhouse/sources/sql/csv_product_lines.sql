-- The sound lines of product files, as text.
SELECT nullif(fields[list_position(names, 'product_id')], '') AS product_id,
       nullif(fields[list_position(names, 'product_name')], '') AS product_name,
       nullif(fields[list_position(names, 'category')], '') AS category,
       nullif(fields[list_position(names, 'price_eur')], '') AS price_eur,
       nullif(fields[list_position(names, 'is_private_label')], '') AS is_private_label,
       nullif(fields[list_position(names, 'weight_gram')], '') AS weight_gram,
       received_at, file_id, line_no
FROM csv_data_lines
WHERE dataset = 'products' AND NOT malformed
