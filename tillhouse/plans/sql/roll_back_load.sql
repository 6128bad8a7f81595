WITH remaining AS (
    SELECT *
    FROM valid_sales
    WHERE NOT (received_at >= DATE '2024-12-02' AND received_at < DATE '2024-12-09')
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY received_at DESC, order_date, store_id, product_id, quantity, unit_price_eur,
                 discount_pct, revenue_eur, payment_method
    ) = 1
)
SELECT transaction_id,
       CASE WHEN old.received_at < DATE '2024-12-02' OR old.received_at >= DATE '2024-12-09'
            THEN 'unchanged'
            WHEN now.revenue_eur IS NULL THEN 'deleted'
            ELSE 'reverted' END AS rollback_action,
       now.order_date, now.store_id, now.product_id, now.quantity,
       now.revenue_eur::DOUBLE AS revenue_eur, now.received_at,
       old.revenue_eur::DOUBLE AS previous_revenue_eur
FROM silver_sales AS old LEFT JOIN remaining AS now USING (transaction_id)
