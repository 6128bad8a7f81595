WITH targets(dataset, kind, names) AS (
    VALUES ('stores', 'text', ['store_id', 'store_name', 'city', 'format']),
           ('stores', 'int', ['opening_year', 'floor_area_m2']),
           ('products', 'text', ['product_id', 'product_name', 'category']),
           ('products', 'money', ['price_eur']),
           ('products', 'flag', ['is_private_label']),
           ('products', 'int', ['weight_gram']),
           ('sales', 'text', ['transaction_id', 'store_id', 'product_id', 'payment_method']),
           ('sales', 'date', ['order_date']),
           ('sales', 'int', ['quantity']),
           ('sales', 'money', ['unit_price_eur', 'revenue_eur']),
           ('sales', 'fraction', ['discount_pct'])
), expected AS (
    SELECT file_id, dataset, unnest(names) AS column_name, kind
    FROM csv_files JOIN targets USING (dataset)
), found AS (
    SELECT file_id, dataset, translate(column_name, capitals, lower(capitals)) AS column_name,
           count(*) AS times, min(column_position) AS column_position
    FROM csv_columns CROSS JOIN spellings
    WHERE dataset IN ('stores', 'products', 'sales')
    GROUP BY ALL
), tested AS (
    SELECT file_id, dataset, column_name,
           regexp_extract(
               value, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
           ) AS digits,
           CASE kind
               WHEN 'int' THEN try_cast(trunc(try_cast(digits AS DECIMAL(38, 26))) AS INT) IS NULL
               WHEN 'money' THEN try_cast(digits AS DECIMAL(12, 2)) IS NULL
               WHEN 'fraction' THEN try_cast(digits AS DECIMAL(5, 4)) IS NULL
               WHEN 'date' THEN NOT regexp_full_match(value, '\d{4}-\d\d-\d\d') OR value < '0001'
                   OR try_cast(value AS DATE) IS NULL
               WHEN 'flag' THEN lower(trim(value, blanks))
                   NOT IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0')
           END AS unreadable
    FROM expected
    JOIN found USING (file_id, dataset, column_name)
    JOIN csv_values USING (file_id, column_position)
    CROSS JOIN spellings
)
SELECT file_id, dataset, column_name, 'type' AS difference, count(*) AS bad_values
FROM tested
WHERE unreadable
GROUP BY ALL
UNION ALL
SELECT file_id, dataset, column_name, 'missing', NULL
FROM expected ANTI JOIN found USING (file_id, column_name)
UNION ALL
SELECT file_id, dataset, column_name, 'unexpected', NULL
FROM found ANTI JOIN expected USING (file_id, column_name)
UNION ALL
SELECT file_id, dataset, column_name, 'repeated', NULL FROM found WHERE times > 1
