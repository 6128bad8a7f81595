WITH starts AS (
    SELECT *, row(product_name, category, price_eur, is_private_label, weight_gram) AS attributes
    FROM product_listings
    QUALIFY attributes IS DISTINCT FROM
            lag(attributes) OVER (PARTITION BY product_id ORDER BY received_at)
)
SELECT product_id, product_name, category, price_eur::DOUBLE AS price_eur, is_private_label,
       weight_gram,
       (row_number() OVER product)::INTEGER AS version_no,
       received_at AS valid_from,
       lead(received_at) OVER product AS valid_to,
       lead(received_at) OVER product IS NULL AS is_current
FROM starts
WINDOW product AS (PARTITION BY product_id ORDER BY received_at)
