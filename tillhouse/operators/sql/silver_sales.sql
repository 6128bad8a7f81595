-- The kept copy of each sale, with exact amounts. DuckDB sorts nulls last.
SELECT *,
       year(order_date)::INTEGER AS year,
       month(order_date)::INTEGER AS month,
       TIMESTAMPTZ '2025-02-01 00:00:00+00' AS ingested_at
FROM valid_sales
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY received_at DESC, order_date, store_id, product_id, quantity, unit_price_eur,
             discount_pct, revenue_eur, payment_method
) = 1
