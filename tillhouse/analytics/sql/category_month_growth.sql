WITH sold AS (
    SELECT category, make_date(year, month, 1) AS period, sum(revenue_eur) AS takings
    FROM silver_sales LEFT JOIN silver_products USING (product_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), periods AS (
    SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM sold
), filled AS (
    SELECT category, periods.period, sum(if(sold.period = periods.period, takings, 0)) AS amount
    FROM sold CROSS JOIN periods
    GROUP BY ALL
)
SELECT category, year(period)::INTEGER AS year, month(period)::INTEGER AS month,
       amount::DOUBLE AS revenue,
       (amount - lag(amount) OVER series)::DOUBLE / nullif(lag(amount) OVER series, 0)
           AS month_growth,
       (amount - lag(amount, 12) OVER series)::DOUBLE / nullif(lag(amount, 12) OVER series, 0)
           AS year_growth
FROM filled
WINDOW series AS (PARTITION BY category ORDER BY period)
