-- The record lines with their unquoted fields; the fields are null where the quoting is invalid.
SELECT
    line_id,
    file_name,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM extract_lines
WHERE line_no <> 1
