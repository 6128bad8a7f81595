SELECT category, discount_pct::DOUBLE AS discount_pct,
       count(*) AS transactions,
       sum(quantity)::BIGINT AS units_sold,
       avg(quantity) AS units_per_sale,
       sum(unit_price_eur::DECIMAL(24, 2) * quantity)::DOUBLE AS gross_revenue,
       sum(revenue_eur)::DOUBLE AS net_revenue,
       sum(unit_price_eur::DECIMAL(24, 2) * quantity - revenue_eur)::DOUBLE AS discount_given
FROM silver_sales LEFT JOIN silver_products USING (product_id)
WHERE unit_price_eur IS NOT NULL AND quantity IS NOT NULL AND discount_pct BETWEEN 0 AND 1
GROUP BY category, discount_pct
