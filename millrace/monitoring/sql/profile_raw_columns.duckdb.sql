-- Joining each table to one row of its own keeps the columns of an empty table in the result.
WITH cells AS (
    FROM (SELECT 'raw_accounts' AS table_name)
    LEFT JOIN (SELECT 1 AS is_row, COLUMNS(*)::TEXT FROM raw_accounts) ON true
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, is_row))))
    UNION ALL
    FROM (SELECT 'raw_subscriptions' AS table_name)
    LEFT JOIN (SELECT 1 AS is_row, COLUMNS(*)::TEXT FROM raw_subscriptions) ON true
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, is_row))))
    UNION ALL
    FROM (SELECT 'raw_feature_usage' AS table_name)
    LEFT JOIN (SELECT 1 AS is_row, COLUMNS(*)::TEXT FROM raw_feature_usage) ON true
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, is_row))))
    UNION ALL
    FROM (SELECT 'raw_support_tickets' AS table_name)
    LEFT JOIN (SELECT 1 AS is_row, COLUMNS(*)::TEXT FROM raw_support_tickets) ON true
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, is_row))))
    UNION ALL
    FROM (SELECT 'raw_churn_events' AS table_name)
    LEFT JOIN (SELECT 1 AS is_row, COLUMNS(*)::TEXT FROM raw_churn_events) ON true
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, is_row))))
)
SELECT
    table_name,
    column_name,
    sum(copies)::BIGINT AS row_count,
    ifnull(max(copies) FILTER (cell ISNULL), 0) AS null_count,
    count(cell) AS distinct_count,
    ifnull(max(copies) FILTER (cell NOTNULL), 0) AS top_value_count
FROM (SELECT table_name, column_name, cell, count(is_row) AS copies FROM cells GROUP BY ALL)
GROUP BY ALL
