SELECT
    usage_id,
    count(*) AS row_count,
    count(DISTINCT (subscription_id, usage_date, feature_name, usage_count)) AS distinct_events,
    CASE distinct_events WHEN 1 THEN 'repeat' WHEN row_count THEN 'collision' ELSE 'both' END AS kind
FROM raw_feature_usage
GROUP BY usage_id
HAVING row_count > 1
