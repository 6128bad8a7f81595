WITH months AS (
    SELECT store_id, format, year, month, sum(revenue_eur) AS takings
    FROM silver_sales JOIN silver_stores USING (store_id)
    GROUP BY ALL
)
SELECT later.format, later.year, later.month,
       count(*) AS comparable_stores,
       sum(later.takings)::DOUBLE AS revenue,
       sum(earlier.takings)::DOUBLE AS prior_revenue,
       sum(later.takings - earlier.takings)::DOUBLE / nullif(prior_revenue, 0) AS growth
FROM months AS later JOIN months AS earlier USING (store_id, month)
WHERE earlier.year = later.year - 1
GROUP BY later.format, later.year, later.month
