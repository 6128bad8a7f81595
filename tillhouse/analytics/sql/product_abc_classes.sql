WITH ranked AS (
    SELECT product_id, sum(revenue_eur) AS revenue,
           row_number() OVER best_first AS sort_position,
           sum(sum(revenue_eur)) OVER best_first AS so_far,
           sum(sum(revenue_eur)) OVER () AS overall
    FROM silver_sales
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    WINDOW best_first AS (ORDER BY sum(revenue_eur) DESC, product_id)
)
SELECT product_id, revenue::DOUBLE AS total_revenue, sort_position,
       so_far::DOUBLE / nullif(overall, 0) AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * overall THEN 'A'
            WHEN so_far - revenue < 0.95 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
