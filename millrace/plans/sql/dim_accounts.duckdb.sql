SELECT
    a.*,
    latest.* EXCLUDE (account_id),
    (SELECT count(*) FROM raw_churn_events WHERE account_id = a.account_id) AS churn_event_count,
    (SELECT max(churn_date) FROM raw_churn_events WHERE account_id = a.account_id) AS most_recent_churn_date,
    (SELECT ifnull(sum(refund_amount_usd), 0) FROM raw_churn_events WHERE account_id = a.account_id)
        AS total_refunded_usd,
    (SELECT count(*) FROM raw_support_tickets WHERE account_id = a.account_id) AS ticket_count,
    (SELECT count(*) FROM raw_support_tickets WHERE account_id = a.account_id AND escalation_flag)
        AS escalated_ticket_count,
    (SELECT avg(satisfaction_score) FROM raw_support_tickets WHERE account_id = a.account_id) AS avg_satisfaction_score
FROM $stg_accounts AS a
LEFT JOIN (
    SELECT
        account_id,
        plan_tier AS current_plan_tier,
        seats AS current_seats,
        billing_frequency AS current_billing_frequency
    FROM raw_subscriptions
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY start_date DESC NULLS LAST, subscription_id DESC) = 1
) AS latest USING (account_id)
