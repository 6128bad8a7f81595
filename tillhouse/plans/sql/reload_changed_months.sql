WITH early AS (
    SELECT *
    FROM valid_sales
    WHERE received_at < DATE '2025-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY received_at DESC, order_date, store_id, product_id, quantity, unit_price_eur,
                 discount_pct, revenue_eur, payment_method
    ) = 1
), late AS (
    SELECT * EXCLUDE (year, month, ingested_at) FROM silver_sales
), states AS (
    SELECT *, true AS was_there, true AS is_there FROM (FROM early INTERSECT FROM late)
    UNION ALL
    SELECT *, true, false FROM (FROM early EXCEPT FROM late)
    UNION ALL
    SELECT *, false, true FROM (FROM late EXCEPT FROM early)
)
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month,
       count(*) FILTER (was_there) AS rows_before,
       count(*) FILTER (is_there) AS rows_after,
       coalesce(sum(revenue_eur) FILTER (was_there), 0)::DOUBLE AS revenue_before,
       coalesce(sum(revenue_eur) FILTER (is_there), 0)::DOUBLE AS revenue_after,
       bool_or(was_there <> is_there) AS rewritten
FROM states
GROUP BY ALL
