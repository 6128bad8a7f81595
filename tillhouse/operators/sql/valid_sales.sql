-- Every copy of a sale that has a key and a revenue of 0 or more.
SELECT * EXCLUDE (delivered)
FROM sales_readings
WHERE transaction_id IS NOT NULL AND revenue_eur >= 0
