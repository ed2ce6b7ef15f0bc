WITH children (child, column_name) AS (
    VALUES
        ('raw_subscriptions', 'account_id'), ('raw_feature_usage', 'subscription_id'),
        ('raw_support_tickets', 'account_id'), ('raw_churn_events', 'account_id')
), invalid AS (
    FROM $check_invalid_values
), tests AS (
    FROM $key_failures WHERE (column_name, test_name) <> ('usage_id', 'unique')
    UNION ALL
    SELECT 'raw_feature_usage', 'usage_pk', unnest(['unique', 'not_null']), unnest([count(*), 0])
    FROM (
        SELECT 1 FROM raw_feature_usage
        GROUP BY usage_id, subscription_id, usage_date, feature_name, usage_count HAVING count(*) > 1
    )
    UNION ALL
    SELECT
        child,
        children.column_name,
        unnest(['not_null', 'relationships']),
        unnest([sum(row_count) FILTER (missing_id ISNULL), sum(row_count) FILTER (missing_id NOTNULL)])
    FROM children LEFT JOIN $check_missing_parents ON child = child_table
    GROUP BY child, children.column_name
    UNION ALL
    SELECT 'raw_accounts', 'signup_plan_tier', 'accepted_values', count(DISTINCT bad_value)
    FROM invalid WHERE column_name = 'plan_tier'
    UNION ALL
    SELECT 'raw_subscriptions', 'billing_frequency', 'accepted_values', count(DISTINCT bad_value)
    FROM invalid WHERE column_name = 'billing_frequency'
    UNION ALL
    SELECT 'raw_support_tickets', 'priority', 'accepted_values', count(DISTINCT bad_value)
    FROM invalid WHERE column_name = 'priority'
    UNION ALL
    SELECT 'raw_subscriptions', 'mrr_amount', 'accepted_range', count(*) FROM invalid WHERE column_name = 'mrr_amount'
)
SELECT
    replace(table_name, 'raw_', 'stg_') AS model,
    column_name,
    test_name,
    ifnull(failures, 0)::BIGINT AS failures,
    if(failures > 0, 'fail', 'pass') AS status
FROM tests
