WITH stores AS (
    SELECT * FROM (SELECT * FROM silver_stores UNION ALL BY NAME SELECT * FROM delivered_stores)
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY received_at DESC, store_name) = 1
), products AS (
    SELECT * FROM (SELECT * FROM silver_products UNION ALL BY NAME SELECT * FROM delivered_products)
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY received_at DESC, product_name, category, price_eur
    ) = 1
), sales AS (
    SELECT *
    FROM (
        SELECT * FROM silver_sales
        UNION ALL BY NAME
        SELECT * FROM delivered_sales
        WHERE NOT malformed AND transaction_id IS NOT NULL AND revenue_eur >= 0
    )
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY received_at DESC, order_date, store_id, product_id, quantity, unit_price_eur,
                 discount_pct, revenue_eur
    ) = 1
), states AS (
    SELECT true AS is_final, store_id, product_id, order_date, category, revenue_eur, quantity,
           store_name, product_name, price_eur
    FROM sales LEFT JOIN stores USING (store_id) LEFT JOIN products USING (product_id)
    UNION ALL BY NAME
    SELECT false AS is_final, store_id, product_id, order_date, category, revenue_eur
    FROM silver_sales LEFT JOIN silver_products USING (product_id)
), grouped AS (
    SELECT *,
           unnest(['revenue_by_store', 'revenue_by_category', 'revenue_by_month',
                   'revenue_by_product']) AS mart,
           unnest([store_id, category, strftime(order_date, '%Y-%m'), product_id]) AS group_key,
           unnest([store_name, NULL, NULL, product_name]) AS name,
           unnest([NULL, NULL, NULL, price_eur]) AS price,
           unnest([1, NULL, 1, NULL]) AS counted,
           unnest([NULL, quantity, NULL, quantity]) AS units
    FROM states
)
SELECT mart, group_key, any_value(name) AS label, any_value(price)::DOUBLE AS price_eur,
       (sum(revenue_eur) FILTER (is_final))::DOUBLE AS total_revenue,
       (sum(counted) FILTER (is_final))::BIGINT AS transactions,
       sum(units)::BIGINT AS units_sold,
       (sum(revenue_eur) FILTER (NOT is_final))::DOUBLE AS previous_revenue
FROM grouped
GROUP BY mart, group_key
HAVING bool_or(is_final)
