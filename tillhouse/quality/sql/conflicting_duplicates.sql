-- A value is wrapped in a list so that null counts as a value of its own.
WITH conflicts AS (
    SELECT transaction_id,
           count(*) AS copies,
           count(DISTINCT row(order_date, store_id, product_id, quantity, unit_price_eur,
                              discount_pct, revenue_eur, payment_method)) AS versions,
           concat_ws(
               ',',
               if(count(DISTINCT [order_date]) > 1, 'order_date', NULL),
               if(count(DISTINCT [store_id]) > 1, 'store_id', NULL),
               if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
               if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
               if(count(DISTINCT [unit_price_eur]) > 1, 'unit_price_eur', NULL),
               if(count(DISTINCT [discount_pct]) > 1, 'discount_pct', NULL),
               if(count(DISTINCT [revenue_eur]) > 1, 'revenue_eur', NULL),
               if(count(DISTINCT [payment_method]) > 1, 'payment_method', NULL)
           ) AS differing_columns,
           min(revenue_eur)::DOUBLE AS min_revenue,
           max(revenue_eur)::DOUBLE AS max_revenue
    FROM valid_sales
    GROUP BY transaction_id
)
SELECT conflicts.*, revenue_eur::DOUBLE AS kept_revenue
FROM conflicts JOIN silver_sales USING (transaction_id)
WHERE versions > 1
