SELECT
    account_id, month_date, industry, country, signup_plan_tier, referral_source,
    prior_mrr, current_mrr, mrr_delta, movement_type,
    reason_code AS churn_reason_code,
    refund_amount_usd AS churn_refund_amount_usd,
    preceding_upgrade_flag AS churn_preceded_by_upgrade,
    preceding_downgrade_flag AS churn_preceded_by_downgrade
FROM $int_account_mrr_changes
JOIN $stg_accounts USING (account_id)
LEFT JOIN $monthly_churn_event USING (account_id, month_date)
