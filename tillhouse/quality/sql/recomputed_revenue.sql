SELECT transaction_id, store_id, product_id,
       revenue_eur::DOUBLE AS revenue_eur,
       expected::DOUBLE AS expected_revenue,
       (revenue_eur - expected)::DOUBLE AS difference
FROM (
    SELECT *, round(unit_price_eur::DECIMAL(30, 2) * quantity * (1 - discount_pct), 2) AS expected
    FROM silver_sales
)
