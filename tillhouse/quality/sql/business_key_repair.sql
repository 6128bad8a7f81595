WITH ids AS (
    SELECT unnest(['transaction_id', 'store_id', 'product_id']) AS column_name,
           unnest([transaction_id, store_id, product_id]) AS raw_value,
           unnest(['TX', 'ST', 'PR']) AS prefix,
           unnest([6, 3, 4]) AS width
    FROM raw_sales
), counted AS (
    SELECT *, count(*) AS row_count FROM ids WHERE raw_value <> '' GROUP BY ALL
), repaired AS (
    SELECT *,
           translate(trim(raw_value, blanks), lower(capitals), capitals) AS bare,
           ltrim(bare[3:], '-0') AS digits,
           CASE WHEN bare[:2] = prefix AND regexp_full_match(bare[3:], '-?[0-9]+')
                THEN prefix || repeat('0', width - length(digits)) || digits END AS repaired_value
    FROM counted CROSS JOIN spellings
)
SELECT column_name, raw_value, repaired_value, row_count
FROM repaired
WHERE raw_value IS DISTINCT FROM repaired_value
