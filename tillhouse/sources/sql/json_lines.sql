-- Every line of every JSON file, with its members as text.
-- DuckDB's parser forgives NaN, Infinity and trailing commas, so these are ruled out here.
WITH split AS (
    SELECT file_id, received_at,
           regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM json_files
), numbered AS (
    SELECT file_id, received_at,
           generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
    FROM split
), parsed AS (
    SELECT *,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') AND NOT regexp_matches(
               regexp_replace(line, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]'
           ) THEN line END AS record
    FROM numbered
    WHERE regexp_matches(line, '[^[:space:]]')
)
SELECT file_id, line_no,
       record ->> 'transaction_id' AS transaction_id,
       record ->> 'order_date' AS order_date,
       record ->> 'store_id' AS store_id,
       record ->> 'product_id' AS product_id,
       record ->> 'quantity' AS quantity,
       record ->> 'unit_price_eur' AS unit_price_eur,
       record ->> 'discount_pct' AS discount_pct,
       record ->> 'revenue_eur' AS revenue_eur,
       record ->> 'payment_method' AS payment_method,
       record IS NULL AS malformed,
       received_at
FROM parsed
