-- One typed row per product and moment of arrival.
SELECT * EXCLUDE (delivered)
FROM product_readings
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id, received_at
    ORDER BY product_name, category, price_eur, is_private_label, weight_gram
) = 1
