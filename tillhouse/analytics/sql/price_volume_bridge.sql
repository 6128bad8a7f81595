WITH later AS (
    SELECT product_id, year, sum(revenue_eur) AS r1, sum(quantity) AS u1 FROM demand GROUP BY ALL
), earlier AS (
    SELECT product_id, year + 1 AS year, r1 AS r0, u1 AS u0 FROM later
)
SELECT category, year,
       coalesce(sum(r0), 0)::DOUBLE AS prior_revenue,
       coalesce(sum(r1), 0)::DOUBLE AS revenue,
       coalesce(sum((u1 - u0) * (r0::DOUBLE / u0)), 0) AS volume_effect,
       coalesce(sum((r1::DOUBLE / u1 - r0::DOUBLE / u0) * u1), 0) AS price_effect,
       coalesce(sum(r1) FILTER (r0 IS NULL), 0)::DOUBLE AS new_revenue,
       coalesce(sum(r0) FILTER (r1 IS NULL), 0)::DOUBLE AS lost_revenue
FROM (SELECT * FROM later FULL JOIN earlier USING (product_id, year))
LEFT JOIN silver_products USING (product_id)
WHERE year IN (SELECT year FROM later) AND year IN (SELECT year FROM earlier)
GROUP BY category, year
