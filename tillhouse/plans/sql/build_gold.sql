SELECT 'revenue_by_store' AS mart, count(*) AS row_count,
       sum(total_revenue::DECIMAL(22, 2))::DOUBLE AS total_revenue,
       sum(transactions)::BIGINT AS transactions, NULL::BIGINT AS units_sold
FROM revenue_by_store
UNION ALL
SELECT 'revenue_by_category', count(*), sum(total_revenue::DECIMAL(22, 2)),
       NULL, sum(units_sold)::BIGINT
FROM revenue_by_category
UNION ALL
SELECT 'revenue_by_month', count(*), sum(total_revenue::DECIMAL(22, 2)),
       sum(transactions)::BIGINT, NULL
FROM revenue_by_month
UNION ALL
SELECT 'revenue_by_product', count(*), sum(total_revenue::DECIMAL(22, 2)),
       NULL, sum(units_sold)::BIGINT
FROM revenue_by_product
