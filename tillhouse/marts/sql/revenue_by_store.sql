-- The average is rounded half up in whole cents, because DuckDB divides decimals as doubles.
SELECT store_id, store_name, city, format,
       sum(revenue_eur)::DOUBLE AS total_revenue,
       count(*) AS transactions,
       ((sum(revenue_eur) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS avg_ticket,
       row_number() OVER (ORDER BY sum(revenue_eur) DESC, store_id) AS sort_position
FROM silver_sales LEFT JOIN silver_stores USING (store_id)
GROUP BY store_id, store_name, city, format
