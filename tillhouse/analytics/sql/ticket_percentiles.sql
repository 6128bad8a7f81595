SELECT store_id,
       count(*) AS transactions,
       (min(revenue_eur) FILTER (100 * covered >= 25 * sales))::DOUBLE AS p25,
       (min(revenue_eur) FILTER (100 * covered >= 50 * sales))::DOUBLE AS p50,
       (min(revenue_eur) FILTER (100 * covered >= 75 * sales))::DOUBLE AS p75,
       (min(revenue_eur) FILTER (100 * covered >= 99 * sales))::DOUBLE AS p99,
       max(revenue_eur)::DOUBLE AS max_ticket
FROM (
    SELECT store_id, revenue_eur,
           count(*) OVER (PARTITION BY store_id ORDER BY revenue_eur) AS covered,
           count(*) OVER (PARTITION BY store_id) AS sales
    FROM silver_sales
)
GROUP BY store_id
