SELECT
    month_date,
    churn_event_id NOTNULL AS has_event,
    reason_code,
    count(*) AS account_count,
    -sum(prior_mrr) AS churned_mrr,
    ifnull(sum(refund_amount_usd), 0) AS refunded_usd
FROM $int_account_mrr_changes LEFT JOIN $monthly_churn_event USING (account_id, month_date)
WHERE movement_type = 'churn'
GROUP BY ALL
