SELECT pick, account_id, tied_date, count(*) AS tied_rows, count(DISTINCT details) > 1 AS values_differ
FROM (
    SELECT 'latest_subscription', account_id, start_date, [plan_tier, seats::TEXT, billing_frequency]
    FROM raw_subscriptions
    QUALIFY start_date = max(start_date) OVER (PARTITION BY account_id)
    UNION ALL
    SELECT
        'monthly_churn_event', account_id, churn_date,
        [reason_code, refund_amount_usd::TEXT, preceding_upgrade_flag::TEXT, preceding_downgrade_flag::TEXT]
    FROM raw_churn_events
    QUALIFY churn_date = max(churn_date) OVER (PARTITION BY account_id, last_day(churn_date))
) AS latest(pick, account_id, tied_date, details)
WHERE account_id NOTNULL
GROUP BY ALL
HAVING tied_rows > 1
