SELECT store_id,
       min(order_date) AS gap_start,
       max(order_date) AS gap_end,
       count(*)::INTEGER AS gap_days,
       bool_or(order_date > last_day) AS ongoing
FROM (
    SELECT *, sum(transactions) OVER (PARTITION BY store_id ORDER BY order_date) AS sales_so_far
    FROM store_calendar
)
WHERE transactions = 0
GROUP BY store_id, sales_so_far
HAVING count(*) >= 3
