SELECT
    subscription_id, account_id, month_date, plan_tier, seats, is_trial, billing_frequency,
    upgrade_flag, downgrade_flag, churn_flag,
    if(is_trial IS TRUE, 0, mrr_amount)::DECIMAL(18, 2) AS mrr_amount
FROM $subscription_terms JOIN $reporting_months ON month_date BETWEEN first_month AND last_month
