FROM (
    SELECT 'raw_accounts', 'plan_tier', account_id, plan_tier
    FROM raw_accounts WHERE plan_tier NOT IN ('Basic', 'Pro', 'Enterprise')
    UNION ALL
    SELECT 'raw_subscriptions', 'billing_frequency', subscription_id, billing_frequency
    FROM raw_subscriptions WHERE billing_frequency NOT IN ('monthly', 'annual')
    UNION ALL
    SELECT 'raw_subscriptions', 'mrr_amount', subscription_id, mrr_amount::TEXT
    FROM raw_subscriptions WHERE mrr_amount < 0
    UNION ALL
    SELECT 'raw_support_tickets', 'priority', ticket_id, priority
    FROM raw_support_tickets WHERE priority NOT IN ('low', 'medium', 'high', 'urgent')
) AS invalid(table_name, column_name, record_id, bad_value)
