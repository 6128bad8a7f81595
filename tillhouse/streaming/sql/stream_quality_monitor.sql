SELECT time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(hours) AS period_start,
       count(*) AS rows_in,
       count(*) - count(transaction_id) AS null_key,
       count(transaction_id) FILTER (revenue_eur IS NULL OR revenue_eur < 0) AS failed_rule,
       count(transaction_id) FILTER (revenue_eur >= 0 AND order_date IS NULL) AS undated,
       (null_key + failed_rule) / rows_in AS reject_rate,
       10 * (null_key + failed_rule) > rows_in AS alert
FROM sales_readings CROSS JOIN range(0, 24, 6) AS back(hours)
GROUP BY period_start
