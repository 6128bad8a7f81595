SELECT category, total_revenue, total_revenue / nullif(sum(total_revenue) OVER (), 0) AS share
FROM revenue_by_category
