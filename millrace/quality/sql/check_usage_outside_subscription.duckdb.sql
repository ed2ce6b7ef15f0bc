SELECT
    subscription_id,
    account_id,
    count(*) FILTER (timing = 'early') AS early_rows,
    count(*) FILTER (timing = 'late') AS late_rows,
    count(usage_date) AS dated_rows,
    (max(usage_date - end_date) FILTER (timing = 'late'))::INTEGER AS max_days_late
FROM (
    SELECT *, CASE WHEN usage_date < start_date THEN 'early' WHEN usage_date > end_date THEN 'late' END AS timing
    FROM raw_feature_usage JOIN raw_subscriptions USING (subscription_id)
)
GROUP BY ALL
HAVING count(timing) > 0
