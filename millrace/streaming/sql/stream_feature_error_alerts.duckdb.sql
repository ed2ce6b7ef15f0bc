SELECT
    feature_name,
    window_start,
    ifnull(sum(usage_count), 0)::BIGINT AS usage_events,
    ifnull(sum(error_count), 0)::BIGINT AS errors,
    usage_events >= 100 AND errors * 5 > usage_events AS is_alert
FROM (SELECT *, usage_date - unnest([0, 1, 2]) AS window_start FROM raw_feature_usage)
WHERE usage_date NOTNULL AND feature_name NOTNULL
GROUP BY feature_name, window_start
