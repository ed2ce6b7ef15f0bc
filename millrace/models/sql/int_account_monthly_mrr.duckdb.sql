SELECT
    grid.account_id,
    month_date,
    sum(ifnull(revenue, 0))::DECIMAL(38, 2) AS mrr,
    count(subscription_id) AS active_subscription_count,
    count(*) FILTER (upgrade_flag) AS upgrade_event_count,
    count(*) FILTER (downgrade_flag) AS downgrade_event_count
FROM (
    SELECT account_id, unnest((SELECT list(month_date) FROM $reporting_months)) AS month_date FROM raw_accounts
) AS grid
LEFT JOIN $subscription_terms AS terms
    ON terms.account_id = grid.account_id AND month_date BETWEEN first_month AND last_month
GROUP BY ALL
