SELECT store_id, year, month,
       sum(if(method = 'pin', revenue_eur, 0))::DOUBLE AS pin_revenue,
       sum(if(method = 'cash', revenue_eur, 0))::DOUBLE AS cash_revenue,
       sum(if(method = 'app', revenue_eur, 0))::DOUBLE AS app_revenue,
       sum(if(method IN ('pin', 'cash', 'app'), 0, revenue_eur))::DOUBLE AS other_revenue,
       count(*) AS transactions,
       count(*) FILTER (method = 'cash') / count(*) AS cash_share
FROM (
    SELECT *, translate(trim(payment_method, blanks), capitals, lower(capitals)) AS method
    FROM silver_sales CROSS JOIN spellings
)
GROUP BY store_id, year, month
