WITH panels AS (
    SELECT 'kpi' AS panel, unnest(range(1, 6)) AS sort_position,
           unnest(['total_revenue', 'transactions', 'stores', 'mean_store_avg_ticket',
                   'avg_ticket']) AS label,
           unnest([total_revenue, transactions, stores, mean_store_avg_ticket, avg_ticket]) AS value
    FROM kpi_summary
    UNION ALL BY NAME
    SELECT 'month' AS panel, sort_position, printf('%04d-%s', year, period) AS label,
           total_revenue AS value
    FROM monthly_series
    UNION ALL BY NAME
    SELECT 'category' AS panel, category AS label, total_revenue AS value, share,
           row_number() OVER (ORDER BY total_revenue DESC, category) AS sort_position
    FROM category_share
    UNION ALL BY NAME
    SELECT 'store' AS panel, sort_position, store_name AS label, total_revenue AS value
    FROM store_ranking
    UNION ALL BY NAME
    SELECT 'product' AS panel, sort_position, product AS label, revenue AS value, category, price,
           sold
    FROM top_products
)
SELECT panel, sort_position, label, value, share, category, price, sold FROM panels
