-- When each raw row happened.
SELECT 'raw_accounts' AS table_name, signup_date::TIMESTAMP AS happened_at FROM raw_accounts
UNION ALL SELECT 'raw_subscriptions', start_date FROM raw_subscriptions
UNION ALL SELECT 'raw_feature_usage', usage_date FROM raw_feature_usage
UNION ALL SELECT 'raw_support_tickets', submitted_at FROM raw_support_tickets
UNION ALL SELECT 'raw_churn_events', churn_date FROM raw_churn_events
