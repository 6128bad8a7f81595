SELECT * REPLACE (
    unit_price_eur::DOUBLE AS unit_price_eur,
    discount_pct::DOUBLE AS discount_pct,
    revenue_eur::DOUBLE AS revenue_eur
)
FROM silver_sales
