SELECT
    name AS table_name,
    max(happened_at) FILTER (happened_at <= TIMESTAMP '2025-01-01 12:00:00') AS newest_at,
    date_sub('hour', newest_at, TIMESTAMP '2025-01-01 12:00:00') AS age_hours,
    count(*) FILTER (happened_at > TIMESTAMP '2025-01-01 12:00:00') AS future_rows,
    count(times.table_name) FILTER (happened_at ISNULL) AS undated_rows,
    CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 72 THEN 'warn' ELSE 'error' END AS status
FROM unnest(['raw_accounts', 'raw_subscriptions', 'raw_feature_usage', 'raw_support_tickets', 'raw_churn_events'])
    AS names(name)
LEFT JOIN $row_times AS times ON times.table_name = name
GROUP BY name
