SELECT
    day_date,
    count(DISTINCT account_id) FILTER (usage_date = day_date) AS active_1d,
    count(DISTINCT account_id) FILTER (usage_date > day_date - 7) AS active_7d,
    count(DISTINCT account_id) AS active_28d,
    active_1d / nullif(active_28d, 0) AS stickiness
FROM $reporting_days
LEFT JOIN (SELECT DISTINCT account_id, usage_date FROM $account_usage) ON usage_date BETWEEN day_date - 27 AND day_date
GROUP BY day_date
