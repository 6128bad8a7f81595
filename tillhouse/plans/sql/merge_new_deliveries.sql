WITH copies AS (
    SELECT * EXCLUDE (year, month, ingested_at), true AS stored FROM silver_sales
    UNION ALL
    SELECT * EXCLUDE (source, file_id, line_no, malformed), false
    FROM delivered_sales
    WHERE NOT malformed AND transaction_id IS NOT NULL AND revenue_eur >= 0
), kept AS (
    SELECT * EXCLUDE (stored),
           CASE WHEN stored THEN 'unchanged'
                WHEN bool_or(stored) OVER (PARTITION BY transaction_id) THEN 'updated'
                ELSE 'inserted' END AS merge_action
    FROM copies
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY received_at DESC, order_date, store_id, product_id, quantity, unit_price_eur,
                 discount_pct, revenue_eur, payment_method, stored DESC
    ) = 1
)
SELECT * REPLACE (
    unit_price_eur::DOUBLE AS unit_price_eur,
    discount_pct::DOUBLE AS discount_pct,
    revenue_eur::DOUBLE AS revenue_eur
)
FROM kept
