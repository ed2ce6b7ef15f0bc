WITH known_accounts AS (
    SELECT account_id FROM raw_accounts
), usage AS (
    SELECT *, count(*) OVER (PARTITION BY usage_id, subscription_id, usage_date, feature_name, usage_count) AS copies
    FROM raw_feature_usage
), staged (model, bad_rows) AS (
    SELECT 'stg_accounts', count(*) FROM raw_accounts WHERE plan_tier NOT IN ('Basic', 'Pro', 'Enterprise')
    UNION ALL
    SELECT 'stg_subscriptions', count(*) FROM raw_subscriptions
    WHERE account_id NOT IN (FROM known_accounts) OR mrr_amount < 0 OR billing_frequency NOT IN ('monthly', 'annual')
    UNION ALL
    SELECT 'stg_feature_usage', count(*) FROM usage
    WHERE (subscription_id IN (SELECT subscription_id FROM raw_subscriptions)) IS NOT TRUE OR copies > 1
    UNION ALL
    SELECT 'stg_support_tickets', count(*) FROM raw_support_tickets
    WHERE (account_id IN (FROM known_accounts)) IS NOT TRUE OR priority NOT IN ('low', 'medium', 'high', 'urgent')
    UNION ALL
    SELECT 'stg_churn_events', count(*) FROM raw_churn_events WHERE (account_id IN (FROM known_accounts)) IS NOT TRUE
), dependants (models, needs) AS (
    VALUES
        (['int_month_spine'], []),
        (['int_subscription_monthly'], ['stg_subscriptions']),
        (['int_account_monthly_mrr', 'int_account_mrr_changes'], ['stg_accounts', 'stg_subscriptions']),
        (['fct_feature_usage_monthly'], ['stg_subscriptions', 'stg_feature_usage']),
        (
            ['dim_accounts', 'fct_mrr_waterfall', 'fct_mrr_waterfall_monthly', 'fct_support_tickets'],
            ['stg_accounts', 'stg_subscriptions', 'stg_support_tickets', 'stg_churn_events']
        )
)
SELECT
    model,
    CASE WHEN bad_rows = 0 THEN 'passed' WHEN bad_rows > 0 THEN 'failed' ELSE 'skipped' END AS status,
    bad_rows
FROM (
    FROM staged
    UNION ALL
    SELECT unnest(models), if(EXISTS (FROM staged WHERE model IN needs AND bad_rows > 0), NULL, 0) FROM dependants
)
