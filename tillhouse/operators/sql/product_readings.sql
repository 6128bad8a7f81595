-- Every raw product row with its typed values, and the row as delivered beside them.
SELECT nullif(product_id, '') AS product_id,
       nullif(product_name, '') AS product_name,
       nullif(category, '') AS category,
       try_cast(price_eur_number AS DECIMAL(12, 2)) AS price_eur,
       CASE WHEN lower(trim(is_private_label, blanks)) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(trim(is_private_label, blanks)) IN ('false', 'f', 'no', 'n', '0') THEN false
       END AS is_private_label,
       try_cast(trunc(try_cast(weight_gram_number AS DECIMAL(38, 26))) AS INTEGER)
           AS weight_gram,
       received_at,
       delivered
FROM (
    SELECT *, delivered,
           regexp_extract(
               COLUMNS(['price_eur', 'weight_gram']),
               '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
           ) AS "\0_number"
    FROM raw_products AS delivered
) CROSS JOIN spellings
