WITH accounts AS (
    FROM raw_accounts WHERE (plan_tier IN ('Basic', 'Pro', 'Enterprise')) IS NOT FALSE
), subscriptions AS (
    FROM raw_subscriptions SEMI JOIN accounts USING (account_id)
    WHERE (mrr_amount >= 0 AND billing_frequency IN ('monthly', 'annual')) IS NOT FALSE
), tickets AS (
    FROM raw_support_tickets SEMI JOIN accounts USING (account_id)
    WHERE (priority IN ('low', 'medium', 'high', 'urgent')) IS NOT FALSE
), churn_events AS (
    FROM raw_churn_events SEMI JOIN accounts USING (account_id)
), usage AS (
    SELECT DISTINCT usage_id, subscription_id, usage_date, feature_name, usage_count
    FROM raw_feature_usage SEMI JOIN subscriptions USING (subscription_id)
)
SELECT table_name, kept_rows, all_rows - kept_rows AS quarantined_rows
FROM (
    VALUES
        ('raw_accounts', (SELECT count(*) FROM accounts), (SELECT count(*) FROM raw_accounts)),
        ('raw_subscriptions', (SELECT count(*) FROM subscriptions), (SELECT count(*) FROM raw_subscriptions)),
        ('raw_support_tickets', (SELECT count(*) FROM tickets), (SELECT count(*) FROM raw_support_tickets)),
        ('raw_churn_events', (SELECT count(*) FROM churn_events), (SELECT count(*) FROM raw_churn_events)),
        ('raw_feature_usage', (SELECT count(*) FROM usage), (SELECT count(*) FROM raw_feature_usage))
) AS counts(table_name, kept_rows, all_rows)
