SELECT
    day_date,
    ifnull(sum(mrr_amount), 0) AS mrr,
    count(subscription_id) AS active_subscriptions,
    count(DISTINCT account_id) FILTER (mrr_amount > 0) AS paying_accounts
FROM $reporting_days
LEFT JOIN (FROM raw_subscriptions SEMI JOIN raw_accounts USING (account_id) WHERE is_trial IS NOT TRUE)
    ON day_date BETWEEN start_date AND ifnull(end_date, DATE '9999-12-31')
GROUP BY ALL
