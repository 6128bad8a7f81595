SELECT file_id, line_no, * EXCLUDE (file_id, line_no, received_at, source) REPLACE (
    unit_price_eur::DOUBLE AS unit_price_eur,
    discount_pct::DOUBLE AS discount_pct,
    revenue_eur::DOUBLE AS revenue_eur
)
FROM delivered_sales
WHERE source = 'json'
