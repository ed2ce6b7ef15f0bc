-- For the id of each raw table, the values on several rows and the null rows.
WITH ids (table_name, id) AS (
    SELECT 'raw_accounts', account_id FROM raw_accounts
    UNION ALL SELECT 'raw_subscriptions', subscription_id FROM raw_subscriptions
    UNION ALL SELECT 'raw_feature_usage', usage_id FROM raw_feature_usage
    UNION ALL SELECT 'raw_support_tickets', ticket_id FROM raw_support_tickets
    UNION ALL SELECT 'raw_churn_events', churn_event_id FROM raw_churn_events
), keyed (table_name, column_name) AS (
    VALUES
        ('raw_accounts', 'account_id'), ('raw_subscriptions', 'subscription_id'), ('raw_feature_usage', 'usage_id'),
        ('raw_support_tickets', 'ticket_id'), ('raw_churn_events', 'churn_event_id')
)
SELECT
    table_name,
    column_name,
    unnest(['unique', 'not_null']) AS test_name,
    unnest([count(id) FILTER (copies > 1), ifnull(max(copies) FILTER (id ISNULL), 0)]) AS failures
FROM keyed LEFT JOIN (SELECT *, count(*) AS copies FROM ids GROUP BY ALL) USING (table_name)
GROUP BY table_name, column_name
