WITH weekly AS (
    SELECT product_id, week, sum(quantity) AS units, sum(revenue_eur) AS revenue,
           count(*) FILTER (discount_pct > 0) > count(*) / 2 AS promoted
    FROM demand
    GROUP BY product_id, week
), runs AS (
    SELECT *, week - 7 * (row_number() OVER (PARTITION BY product_id ORDER BY week))::INT AS run
    FROM weekly
    WHERE promoted
), regular AS (
    SELECT product_id, avg(units) AS regular_weekly_units
    FROM weekly
    WHERE NOT promoted
    GROUP BY product_id
)
SELECT product_id,
       min(week) AS first_week,
       count(*)::INTEGER AS weeks,
       sum(units)::BIGINT AS units_sold,
       sum(revenue)::DOUBLE AS total_revenue,
       regular_weekly_units,
       avg(units) / regular_weekly_units AS uplift
FROM runs LEFT JOIN regular USING (product_id)
GROUP BY product_id, run, regular_weekly_units
