WITH centred AS (
    SELECT transaction_id, product_id, quantity, revenue_eur::DOUBLE AS revenue_eur,
           median(quantity::DOUBLE) OVER (PARTITION BY product_id) AS median_quantity
    FROM silver_sales
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY product_id) >= 10
)
SELECT *,
       median(abs(quantity - median_quantity)) OVER (PARTITION BY product_id) AS median_deviation
FROM centred
QUALIFY abs(quantity - median_quantity) > 5 * greatest(median_deviation, 1)
