WITH RECURSIVE weekly AS (
    SELECT product_id, week, sum(quantity)::DOUBLE AS units FROM demand GROUP BY ALL
), levels AS (
    SELECT product_id, min(week) AS week, arg_min(units, week) AS level, NULL::DOUBLE AS miss
    FROM weekly
    WHERE week + 6 <= (SELECT max(order_date) FROM demand)
    GROUP BY product_id
    UNION ALL
    SELECT levels.product_id, levels.week + 7,
           0.2 * coalesce(units, 0) + 0.8 * level, abs(coalesce(units, 0) - level)
    FROM levels
    LEFT JOIN weekly ON weekly.product_id = levels.product_id AND weekly.week = levels.week + 7
    WHERE levels.week + 13 <= (SELECT max(order_date) FROM demand)
)
SELECT product_id, count(*)::INTEGER AS weeks, arg_max(level, week) AS demand_level,
       avg(miss) AS mean_abs_error
FROM levels
GROUP BY product_id
