WITH early AS (
    SELECT *
    FROM valid_sales
    WHERE received_at < DATE '2024-10-01'
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY received_at DESC, order_date, store_id, product_id, quantity, unit_price_eur,
                 discount_pct, revenue_eur, payment_method
    ) = 1
), states AS (
    SELECT *, false AS is_final FROM early
    UNION ALL BY NAME
    SELECT *, true AS is_final FROM silver_sales
), grouped AS (
    SELECT unnest(['revenue_by_store', 'revenue_by_category', 'revenue_by_month',
                   'revenue_by_product']) AS mart,
           unnest([store_id, category, strftime(order_date, '%Y-%m'), product_id]) AS group_key,
           revenue_eur, is_final
    FROM states LEFT JOIN silver_products USING (product_id)
)
SELECT mart, group_key,
       (sum(revenue_eur) FILTER (is_final))::DOUBLE AS total_revenue,
       (sum(revenue_eur) FILTER (NOT is_final))::DOUBLE AS previous_revenue
FROM grouped
GROUP BY mart, group_key
HAVING bool_or(is_final)
