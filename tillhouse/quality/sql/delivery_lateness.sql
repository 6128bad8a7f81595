WITH arrivals AS (
    SELECT transaction_id, min(received_at)::DATE AS arrived FROM raw_sales GROUP BY transaction_id
), delays AS (
    SELECT store_id, (arrived - order_date)::INTEGER AS delay,
           100 * count(*) OVER (PARTITION BY store_id ORDER BY arrived - order_date)
               >= 95 * count(*) OVER (PARTITION BY store_id) AS covers_most
    FROM silver_sales JOIN arrivals USING (transaction_id)
    WHERE order_date IS NOT NULL
)
SELECT store_id,
       count(*) AS transactions,
       count(*) FILTER (delay > 1) AS late_sales,
       count(*) FILTER (delay < 0) AS future_dated,
       avg(delay) AS mean_delay_days,
       min(delay) FILTER (covers_most) AS p95_delay_days,
       max(delay) AS max_delay_days
FROM delays
GROUP BY store_id
