SELECT
    'raw_' || stem AS table_name,
    count(*) FILTER (is_readable) AS rows_loaded,
    count(*) FILTER (NOT is_readable) AS rows_rejected,
    ifnull(sum(len(fields) - list_count(fields)) FILTER (is_readable), 0)::BIGINT AS null_fields
FROM unnest(['accounts', 'subscriptions', 'feature_usage', 'support_tickets', 'churn_events']) AS stems(stem)
LEFT JOIN $checked_records ON file_name = stem || '.csv'
GROUP BY stem
