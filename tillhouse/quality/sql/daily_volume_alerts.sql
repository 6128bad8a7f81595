WITH judged AS (
    SELECT today.store_id, today.order_date, today.transactions,
           sum(earlier.transactions) / 8 AS baseline
    FROM store_calendar AS today
    CROSS JOIN range(7, 57, 7) AS back(days)
    JOIN store_calendar AS earlier
        ON earlier.store_id = today.store_id AND earlier.order_date = today.order_date - days::INT
    WHERE today.order_date BETWEEN today.first_day + 56 AND today.last_day
    GROUP BY ALL
)
SELECT *, if(transactions > baseline, 'spike', 'drop') AS alert
FROM judged
WHERE abs(transactions - baseline) >= 3
  AND (transactions >= 2 * baseline OR transactions <= baseline / 2)
