-- The kept copy of each product, with its exact price.
SELECT * EXCLUDE (delivered), TIMESTAMPTZ '2025-02-01 00:00:00+00' AS ingested_at
FROM product_readings
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY received_at DESC, product_name, category, price_eur, is_private_label, weight_gram
) = 1
