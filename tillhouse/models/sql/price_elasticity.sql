WITH points AS (
    SELECT category, product_id,
           ln(sum(revenue_eur)::DOUBLE / sum(quantity)) AS x, ln(sum(quantity)) AS y
    FROM demand JOIN silver_products USING (product_id)
    WHERE revenue_eur > 0 AND category IS NOT NULL
    GROUP BY category, product_id, week
), centred AS (
    SELECT category, product_id, x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy
    FROM points
    WINDOW product AS (PARTITION BY product_id)
)
SELECT category,
       count(DISTINCT product_id) AS products,
       count(*) AS observations,
       CASE WHEN sum(dx * dx) >= 1e-9 THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred
GROUP BY category
