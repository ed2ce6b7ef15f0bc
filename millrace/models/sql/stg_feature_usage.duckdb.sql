SELECT
    md5(array_to_string(
        [
            ifnull(part, '_dbt_utils_surrogate_key_null_')
            FOR part IN [usage_id::TEXT, subscription_id::TEXT, usage_date::TEXT, feature_name, usage_count::TEXT]
        ],
        '-'
    )) AS usage_pk,
    *
FROM raw_feature_usage
