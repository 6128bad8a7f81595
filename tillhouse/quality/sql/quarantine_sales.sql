SELECT delivered.*, reason
FROM (
    SELECT delivered,
           CASE WHEN transaction_id IS NULL THEN 'null_key'
                WHEN coalesce(delivered.revenue_eur, '') = '' THEN 'missing_revenue'
                WHEN revenue_eur IS NULL THEN 'unreadable_revenue'
                WHEN revenue_eur < 0 THEN 'negative_revenue' END AS reason
    FROM sales_readings
)
WHERE reason IS NOT NULL
