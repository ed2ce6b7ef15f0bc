WITH columns AS (
    SELECT *, max(column_no) OVER (PARTITION BY file_name) AS width FROM $infer_extract_types
), cells AS (
    SELECT
        columns.*,
        line_id,
        (len(fields) = width) IS TRUE AS is_loaded,
        CASE WHEN is_loaded THEN fields[column_no] END AS field,
        CASE WHEN inferred_type IN ('bigint', 'double') THEN try_cast(field AS DOUBLE) END AS number,
        CASE WHEN inferred_type IN ('date', 'timestamp') THEN try_cast(field AS TIMESTAMP) END AS moment
    FROM columns LEFT JOIN $extract_records USING (file_name)
)
SELECT
    file_name,
    column_no,
    column_name,
    replace(inferred_type, 'timestamp', 'timestamp_ntz') AS stored_type,
    count(*) FILTER (is_loaded) AS rows_loaded,
    count(line_id) - rows_loaded AS rows_rejected,
    rows_loaded - count(field) AS null_count,
    CASE inferred_type
        WHEN 'boolean' THEN count(DISTINCT lower(field))
        WHEN 'bigint' THEN count(DISTINCT try_cast(field AS BIGINT))
        WHEN 'double' THEN count(DISTINCT number)
        WHEN 'string' THEN count(DISTINCT field)
        ELSE count(DISTINCT moment)
    END AS distinct_count,
    avg(number) AS mean_value,
    max(moment) AS latest_value
FROM cells
GROUP BY file_name, column_no, column_name, inferred_type
