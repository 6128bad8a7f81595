WITH years AS (
    SELECT store_id, year, format, floor_area_m2, sum(revenue_eur) AS revenue
    FROM silver_sales JOIN silver_stores USING (store_id)
    WHERE year IS NOT NULL AND floor_area_m2 > 0
    GROUP BY ALL
)
SELECT own.store_id, own.year, own.format, own.floor_area_m2,
       own.revenue::DOUBLE AS total_revenue,
       own.revenue::DOUBLE / own.floor_area_m2 AS revenue_per_m2,
       sum(peer.revenue)::DOUBLE / sum(peer.floor_area_m2) AS peer_revenue_per_m2,
       (1 + count(*) FILTER (
           peer.revenue * own.floor_area_m2 > own.revenue * peer.floor_area_m2
       ))::INTEGER AS peer_rank
FROM years AS own
JOIN years AS peer ON peer.year = own.year AND peer.format IS NOT DISTINCT FROM own.format
GROUP BY ALL
