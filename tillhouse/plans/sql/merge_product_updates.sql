WITH copies AS (
    SELECT * EXCLUDE (ingested_at), true AS stored FROM silver_products
    UNION ALL
    SELECT * EXCLUDE (delivered), false FROM delivered_products WHERE product_id IS NOT NULL
)
SELECT * EXCLUDE (stored) REPLACE (price_eur::DOUBLE AS price_eur),
       (max(price_eur) FILTER (stored) OVER product)::DOUBLE AS previous_price_eur,
       CASE WHEN stored THEN 'unchanged'
            WHEN bool_or(stored) OVER product THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM copies
WINDOW product AS (PARTITION BY product_id)
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY received_at DESC, product_name, category, price_eur, is_private_label, weight_gram,
             stored DESC
) = 1
