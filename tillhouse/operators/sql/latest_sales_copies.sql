SELECT *
FROM keyed_sales
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY received_at DESC, order_date, store_id, product_id, quantity, unit_price_eur,
             discount_pct, revenue_eur, payment_method
) = 1
