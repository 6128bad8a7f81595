WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
           unnest(words) AS word
    FROM split
), passages AS (
    SELECT *,
           string_agg(word, ' ') OVER (
               PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
           ) AS passage
    FROM placed
), judged AS (
    SELECT *, place + 12 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM passages
), marked AS (
    SELECT *,
           bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING) IS TRUE
               AS removed
    FROM judged
)
SELECT split.doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN marked USING (row_no)
GROUP BY row_no, split.doc_id
