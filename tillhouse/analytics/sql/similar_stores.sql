WITH profiles AS (
    SELECT store_id, product_id, sum(revenue_eur)::DOUBLE AS revenue
    FROM silver_sales SEMI JOIN silver_stores USING (store_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
), units AS (
    SELECT *, revenue / sqrt(sum(revenue * revenue) OVER (PARTITION BY store_id)) AS weight
    FROM profiles
), pairs AS (
    SELECT own.store_id, peer.store_id AS peer_store_id,
           sum(own.weight * peer.weight) AS similarity, count(*) AS shared_products
    FROM units AS own JOIN units AS peer USING (product_id)
    WHERE own.store_id <> peer.store_id
    GROUP BY ALL
)
SELECT store_id,
       (row_number() OVER (
           PARTITION BY store_id ORDER BY round(similarity, 9) DESC, peer_store_id
       ))::INTEGER AS sort_position,
       peer_store_id, similarity, shared_products
FROM pairs
QUALIFY sort_position <= 5
