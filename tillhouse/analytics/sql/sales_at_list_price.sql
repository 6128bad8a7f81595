WITH listed AS (
    SELECT transaction_id, listing.price_eur
    FROM silver_sales AS sale JOIN product_listings AS listing USING (product_id)
    WHERE listing.received_at <= sale.order_date
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY listing.received_at DESC) = 1
)
SELECT transaction_id, product_id, order_date,
       unit_price_eur::DOUBLE AS unit_price_eur,
       price_eur::DOUBLE AS list_price_eur,
       (unit_price_eur - price_eur)::DOUBLE AS price_gap,
       CASE sign(price_gap) WHEN 1 THEN 'above' WHEN -1 THEN 'below' WHEN 0 THEN 'equal'
            ELSE 'unknown' END AS price_status
FROM silver_sales LEFT JOIN listed USING (transaction_id)
