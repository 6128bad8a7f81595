SELECT year, printf('%02d', month) AS period, total_revenue,
       row_number() OVER (ORDER BY year, month) AS sort_position
FROM revenue_by_month
WHERE year IS NOT NULL
