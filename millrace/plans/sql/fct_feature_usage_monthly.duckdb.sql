SELECT
    account_id,
    month_date,
    list_unique(list(feature_name))::BIGINT AS distinct_features_used,
    sum(usage_count)::BIGINT AS total_usage_events,
    sum(usage_duration_secs)::BIGINT AS total_usage_duration_secs,
    sum(error_count)::BIGINT AS total_errors,
    sum(if(is_beta_feature IS TRUE, usage_count, 0))::BIGINT AS beta_usage_events
FROM $account_usage
GROUP BY ALL
