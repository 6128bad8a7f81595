WITH months AS (
    SELECT DISTINCT transaction_id, date_trunc('month', order_date) AS period
    FROM valid_sales
    WHERE order_date IS NOT NULL
), closing AS (
    SELECT transaction_id, period, revenue_eur AS at_close
    FROM months JOIN valid_sales USING (transaction_id)
    WHERE received_at < period + INTERVAL 1 MONTH + INTERVAL 1 DAY
    QUALIFY date_trunc('month', order_date) = period AND row_number() OVER (
        PARTITION BY transaction_id, period
        ORDER BY received_at DESC, order_date, store_id, product_id, quantity, unit_price_eur,
                 discount_pct, revenue_eur
    ) = 1
), settled AS (
    SELECT transaction_id, date_trunc('month', order_date) AS period, revenue_eur AS at_last
    FROM silver_sales
    WHERE order_date IS NOT NULL
)
SELECT year(period)::INTEGER AS year, month(period)::INTEGER AS month,
       coalesce(sum(at_close), 0)::DOUBLE AS closing_revenue,
       coalesce(sum(at_last), 0)::DOUBLE AS final_revenue,
       (coalesce(sum(at_last), 0) - coalesce(sum(at_close), 0))::DOUBLE AS restatement,
       count(*) - count(at_close) AS added,
       count(*) - count(at_last) AS removed,
       count(*) FILTER (at_close <> at_last) AS revalued
FROM closing FULL JOIN settled USING (transaction_id, period)
GROUP BY ALL
