WITH sold AS (
    SELECT product_id, product_name, category, is_private_label, sum(revenue_eur) AS revenue
    FROM silver_sales JOIN silver_products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (revenue),
       revenue::DOUBLE AS total_revenue,
       (sum(revenue) OVER peers)::DOUBLE AS category_revenue,
       total_revenue / category_revenue AS share_of_category
FROM sold
WINDOW peers AS (PARTITION BY category)
QUALIFY revenue * count(*) OVER peers > sum(revenue) OVER peers
