-- Every raw sales row with its typed values, and the row as delivered beside them.
SELECT nullif(transaction_id, '') AS transaction_id,
       CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(order_date AS DATE) END AS order_date,
       nullif(store_id, '') AS store_id,
       nullif(product_id, '') AS product_id,
       try_cast(trunc(try_cast(quantity_number AS DECIMAL(38, 26))) AS INTEGER) AS quantity,
       try_cast(unit_price_eur_number AS DECIMAL(12, 2)) AS unit_price_eur,
       try_cast(discount_pct_number AS DECIMAL(5, 4)) AS discount_pct,
       try_cast(revenue_eur_number AS DECIMAL(12, 2)) AS revenue_eur,
       nullif(payment_method, '') AS payment_method,
       received_at,
       delivered
FROM (
    SELECT *, delivered,
           regexp_extract(
               COLUMNS(['quantity', 'unit_price_eur', 'discount_pct', 'revenue_eur']),
               '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
           ) AS "\0_number"
    FROM raw_sales AS delivered
)
