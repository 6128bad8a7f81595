SELECT year, month,
       sum(revenue_eur)::DOUBLE AS total_revenue,
       count(*) AS transactions,
       row_number() OVER (ORDER BY year NULLS FIRST, month) AS sort_position
FROM silver_sales
GROUP BY year, month
