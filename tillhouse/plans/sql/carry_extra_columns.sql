WITH kept AS (
    SELECT store_id AS record_key, file_id, line_no,
           ['store_id', 'store_name', 'city', 'format', 'opening_year', 'floor_area_m2'] AS known
    FROM delivered_stores
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id
        ORDER BY received_at DESC, store_name, city, format, opening_year, floor_area_m2, file_id,
                 line_no
    ) = 1
    UNION ALL
    SELECT product_id, delivered.file_id, delivered.line_no,
           ['product_id', 'product_name', 'category', 'price_eur', 'is_private_label',
            'weight_gram']
    FROM delivered_products
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY received_at DESC, product_name, category, price_eur, is_private_label, weight_gram,
                 delivered.file_id, delivered.line_no
    ) = 1
    UNION ALL
    SELECT transaction_id, file_id, line_no,
           ['transaction_id', 'order_date', 'store_id', 'product_id', 'quantity', 'unit_price_eur',
            'discount_pct', 'revenue_eur', 'payment_method', 'year', 'month']
    FROM delivered_sales
    WHERE source = 'csv' AND NOT malformed AND transaction_id IS NOT NULL AND revenue_eur >= 0
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY received_at DESC, order_date, store_id, product_id, quantity, unit_price_eur,
                 discount_pct, revenue_eur, payment_method, file_id, line_no
    ) = 1
), cells AS (
    SELECT file_id, line_no, known, names, fields, unnest(list_distinct(names)) AS column_name
    FROM kept JOIN csv_data_lines USING (file_id, line_no)
), extras AS (
    SELECT file_id, line_no, column_name, fields[list_position(names, column_name)] AS value
    FROM cells
    WHERE NOT list_contains(known || ['', 'received_at', 'ingested_at'], column_name) AND value <> ''
)
SELECT dataset, record_key, column_name, value, file_id, line_no
FROM kept JOIN csv_files USING (file_id) LEFT JOIN extras USING (file_id, line_no)
