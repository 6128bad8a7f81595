WITH tests AS (
    SELECT 'store_known' AS rule_name, transaction_id AS key, store_id AS value,
           store_id IN (SELECT store_id FROM silver_stores) AS holds
    FROM silver_sales
    UNION ALL
    SELECT 'product_known', transaction_id, product_id,
           product_id IN (SELECT product_id FROM silver_products)
    FROM silver_sales
    UNION ALL
    SELECT 'discount_in_range', transaction_id, discount_pct::VARCHAR, discount_pct BETWEEN 0 AND 1
    FROM silver_sales
    UNION ALL
    SELECT 'payment_listed', transaction_id, payment_method,
           payment_method IN ('pin', 'cash', 'app')
    FROM silver_sales
    UNION ALL
    SELECT 'format_listed', store_id, format, format IN ('superstore', 'city', 'neighbourhood')
    FROM silver_stores
), rules AS (
    SELECT unnest(['store_known', 'product_known', 'discount_in_range', 'payment_listed',
                   'format_listed']) AS rule_name
)
SELECT rule_name,
       count(value) FILTER (holds) AS passed,
       count(value) FILTER (NOT holds) AS failed,
       count(key) - count(value) AS missing,
       min(key) FILTER (value IS NOT NULL AND NOT holds) AS first_failed_key,
       failed = 0 AS rule_holds
FROM rules LEFT JOIN tests USING (rule_name)
GROUP BY rule_name
