WITH judged AS (
    SELECT order_date, revenue_eur,
           CASE WHEN transaction_id IS NULL THEN 'null_key'
                WHEN revenue_eur < 0 THEN 'negative'
                WHEN row_number() OVER (
                    PARTITION BY transaction_id, revenue_eur >= 0
                    ORDER BY received_at DESC, order_date, store_id, product_id, quantity,
                             unit_price_eur, discount_pct, revenue_eur
                ) > 1 THEN 'superseded'
                ELSE 'gold' END AS fate
    FROM sales_readings
)
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
       count(*) AS raw_rows,
       count(*) - count(revenue_eur) AS no_amount_rows,
       coalesce(sum(revenue_eur), 0)::DOUBLE AS raw_revenue,
       coalesce(sum(revenue_eur) FILTER (fate = 'null_key'), 0)::DOUBLE AS null_key_revenue,
       coalesce(sum(revenue_eur) FILTER (fate = 'negative'), 0)::DOUBLE AS negative_revenue,
       coalesce(sum(revenue_eur) FILTER (fate = 'superseded'), 0)::DOUBLE AS superseded_revenue,
       coalesce(sum(revenue_eur) FILTER (fate = 'gold'), 0)::DOUBLE AS gold_revenue
FROM judged
GROUP BY ALL
