SELECT
    table_name,
    column_name,
    test_name,
    if(column_name = 'usage_id' AND test_name = 'unique', 'warn', 'error') AS severity,
    failures,
    CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM (
    FROM $key_failures
    UNION ALL
    SELECT 'raw_subscriptions', 'account_id', 'not_null', count(*) FILTER (account_id ISNULL) FROM raw_subscriptions
)
