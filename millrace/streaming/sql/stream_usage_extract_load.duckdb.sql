SELECT
    line_id,
    fields[1]::BIGINT AS usage_id,
    fields[2]::BIGINT AS subscription_id,
    fields[3]::DATE AS usage_date,
    fields[4] AS feature_name,
    fields[5]::INTEGER AS usage_count,
    fields[6]::INTEGER AS usage_duration_secs,
    fields[7]::INTEGER AS error_count,
    fields[8]::BOOLEAN AS is_beta_feature
FROM $checked_records
WHERE file_name = 'feature_usage.csv' AND is_readable
