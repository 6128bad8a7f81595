SELECT store_id, store_name, total_revenue,
       row_number() OVER (ORDER BY total_revenue, store_id) AS sort_position
FROM revenue_by_store
