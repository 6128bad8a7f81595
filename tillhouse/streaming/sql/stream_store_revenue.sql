SELECT store_id, year, month, store_name,
       sum(revenue_eur)::DOUBLE AS total_revenue,
       count(*) AS transactions,
       ((sum(revenue_eur) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS avg_ticket
FROM silver_sales LEFT JOIN silver_stores USING (store_id)
GROUP BY store_id, year, month, store_name
