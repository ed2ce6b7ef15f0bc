SELECT
    churn_event_id,
    churn.account_id,
    churn_date,
    ifnull(sum(usage_count) FILTER (churn_date - usage_date <= 30), 0)::BIGINT AS usage_last_30_days,
    ifnull(sum(usage_count) FILTER (churn_date - usage_date BETWEEN 31 AND 60), 0)::BIGINT AS usage_previous_30_days,
    count(DISTINCT usage_date) FILTER (churn_date - usage_date <= 30) AS active_days_last_30,
    min(churn_date - usage_date)::INTEGER AS days_since_last_use
FROM raw_churn_events AS churn
LEFT JOIN $account_usage AS usage ON usage.account_id = churn.account_id AND usage_date < churn_date
WHERE churn.account_id NOTNULL AND churn_date NOTNULL
GROUP BY ALL
