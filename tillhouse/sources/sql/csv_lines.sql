-- Every non-empty line of every CSV file with its unquoted fields; a broken line has none.
WITH split AS (
    SELECT file_id, dataset, received_at,
           regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM csv_files
), numbered AS (
    SELECT file_id, dataset, received_at,
           generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
    FROM split
)
SELECT file_id, dataset, received_at, line_no,
       line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
                  FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)]
            ELSE [] END AS fields
FROM numbered
WHERE line <> ''
