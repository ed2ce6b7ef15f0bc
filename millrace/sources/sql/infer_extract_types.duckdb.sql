WITH headers AS (
    SELECT file_name, split(arg_min(line_text, line_id), ',') AS names FROM extract_lines WHERE line_no = 1 GROUP BY ALL
), filled AS (
    FROM (
        SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
        FROM $extract_records JOIN headers USING (file_name)
        WHERE len(fields) = len(names)
    )
    WHERE field NOTNULL
), typed AS (
    SELECT *, [kind FOR kind IN ['boolean', 'bigint', 'double', 'date', 'timestamp'] IF $field_fits] AS kinds
    FROM filled
)
SELECT
    file_name,
    column_no::INTEGER AS column_no,
    column_name,
    CASE
        WHEN bool_and('boolean' IN kinds) THEN 'boolean'
        WHEN bool_and('bigint' IN kinds) THEN 'bigint'
        WHEN bool_and('double' IN kinds) THEN 'double'
        WHEN bool_and('date' IN kinds) THEN 'date'
        WHEN bool_and('date' IN kinds OR 'timestamp' IN kinds) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(field) AS filled_count
FROM (SELECT file_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers)
LEFT JOIN typed USING (file_name, column_no)
GROUP BY file_name, column_no, column_name
