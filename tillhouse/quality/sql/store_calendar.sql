-- Every day from each known store's first sale to the chain's last, with that day's sales.
WITH daily AS (
    SELECT store_id, order_date, count(*) AS sales, sum(revenue_eur) AS takings
    FROM silver_sales SEMI JOIN silver_stores USING (store_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT store_id, min(order_date) AS first_day, max(order_date) AS last_day,
           unnest(generate_series(
               min(order_date), (SELECT max(order_date) FROM silver_sales), INTERVAL 1 DAY
           ))::DATE AS order_date
    FROM daily
    GROUP BY store_id
)
SELECT days.*, coalesce(sales, 0) AS transactions, coalesce(takings, 0) AS revenue
FROM days LEFT JOIN daily USING (store_id, order_date)
