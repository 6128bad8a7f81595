SELECT store_id, order_date,
       revenue::DOUBLE AS revenue,
       (sum(revenue) OVER (store ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
       (sum(revenue) OVER (store ROWS 27 PRECEDING))::DOUBLE AS revenue_28d,
       (sum(revenue) OVER (PARTITION BY store_id, year(order_date) ORDER BY order_date))::DOUBLE
           AS revenue_ytd
FROM store_calendar
WHERE order_date <= last_day
WINDOW store AS (PARTITION BY store_id ORDER BY order_date)
