WITH cells (table_name, column_name, spelling) AS (
    SELECT 'raw_accounts', 'industry', industry FROM raw_accounts
    UNION ALL SELECT 'raw_accounts', 'country', country FROM raw_accounts
    UNION ALL SELECT 'raw_accounts', 'referral_source', referral_source FROM raw_accounts
    UNION ALL SELECT 'raw_accounts', 'plan_tier', plan_tier FROM raw_accounts
    UNION ALL SELECT 'raw_subscriptions', 'plan_tier', plan_tier FROM raw_subscriptions
    UNION ALL SELECT 'raw_subscriptions', 'billing_frequency', billing_frequency FROM raw_subscriptions
    UNION ALL SELECT 'raw_feature_usage', 'feature_name', feature_name FROM raw_feature_usage
    UNION ALL SELECT 'raw_support_tickets', 'priority', priority FROM raw_support_tickets
    UNION ALL SELECT 'raw_churn_events', 'reason_code', reason_code FROM raw_churn_events
), spellings AS (
    SELECT *, count(*) AS row_count FROM cells WHERE spelling IS NOT NULL GROUP BY ALL
)
SELECT *, first(spelling) OVER alike AS usual_spelling, first(row_count) OVER alike AS usual_row_count
FROM spellings
WINDOW alike AS (
    PARTITION BY table_name, column_name, lower(regexp_replace(spelling, '[\pZ\t\r\n_-]', '', 'g'))
    ORDER BY row_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
