SELECT *, count(*) AS row_count
FROM (
    SELECT 'raw_subscriptions', account_id, 'account_id'
    FROM raw_subscriptions ANTI JOIN raw_accounts USING (account_id)
    UNION ALL
    SELECT 'raw_support_tickets', account_id, 'account_id'
    FROM raw_support_tickets ANTI JOIN raw_accounts USING (account_id)
    UNION ALL
    SELECT 'raw_churn_events', account_id, 'account_id' FROM raw_churn_events ANTI JOIN raw_accounts USING (account_id)
    UNION ALL
    SELECT 'raw_feature_usage', subscription_id, 'subscription_id'
    FROM raw_feature_usage ANTI JOIN raw_subscriptions USING (subscription_id)
) AS orphans(child_table, missing_id, column_name)
GROUP BY ALL
