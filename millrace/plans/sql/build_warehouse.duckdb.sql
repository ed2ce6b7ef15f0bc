FROM (
    VALUES
        ('stg_accounts', 'staging', 'view', (SELECT count(*) FROM raw_accounts)),
        ('stg_subscriptions', 'staging', 'view', (SELECT count(*) FROM raw_subscriptions)),
        ('stg_feature_usage', 'staging', 'view', (SELECT count(*) FROM raw_feature_usage)),
        ('stg_support_tickets', 'staging', 'view', (SELECT count(*) FROM raw_support_tickets)),
        ('stg_churn_events', 'staging', 'view', (SELECT count(*) FROM raw_churn_events)),
        ('int_month_spine', 'intermediate', 'view', 24),
        ('int_subscription_monthly', 'intermediate', 'view', (SELECT count(*) FROM $int_subscription_monthly)),
        ('int_account_monthly_mrr', 'intermediate', 'view', (SELECT 24 * count(*) FROM raw_accounts)),
        ('int_account_mrr_changes', 'intermediate', 'view', (SELECT 24 * count(*) FROM raw_accounts)),
        ('dim_accounts', 'marts', 'table', (SELECT count(*) FROM raw_accounts)),
        ('fct_mrr_waterfall', 'marts', 'table', (SELECT 24 * count(*) FROM raw_accounts)),
        ('fct_mrr_waterfall_monthly', 'marts', 'table', (SELECT 24 * sign(count(*)) FROM raw_accounts)),
        ('fct_support_tickets', 'marts', 'table', (SELECT count(*) FROM raw_support_tickets)),
        ('fct_feature_usage_monthly', 'marts', 'table', (SELECT count(*) FROM $fct_feature_usage_monthly))
) AS models(model, layer, stored_as, row_count)
