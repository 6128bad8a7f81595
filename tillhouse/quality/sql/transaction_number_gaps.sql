WITH present AS (
    SELECT DISTINCT trim(transaction_id, blanks)[3:]::BIGINT AS n
    FROM raw_sales CROSS JOIN spellings
    WHERE regexp_full_match(trim(transaction_id, blanks), '[Tt][Xx][0-9]{1,18}')
)
SELECT n + 1 AS first_missing,
       lead(n) OVER (ORDER BY n) - 1 AS last_missing,
       last_missing - n AS missing_count,
       printf('TX%06d', n + 1) AS first_missing_id
FROM present
QUALIFY missing_count > 0
