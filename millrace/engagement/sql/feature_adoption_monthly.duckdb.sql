SELECT
    feature_name,
    month_date,
    count(DISTINCT account_id) AS using_accounts,
    count(DISTINCT account_id) FILTER (month_date = first_month) AS first_time_accounts,
    using_accounts / max(active_accounts) AS adoption_rate,
    ifnull(sum(usage_count), 0)::BIGINT AS usage_events,
    ifnull(sum(usage_count) FILTER (is_beta_feature), 0)::BIGINT AS beta_usage_events,
    ifnull(sum(error_count), 0) / nullif(usage_events, 0) AS errors_per_use
FROM (
    SELECT
        *,
        min(month_date) OVER (PARTITION BY account_id, feature_name) AS first_month,
        count(DISTINCT account_id) OVER (PARTITION BY month_date) AS active_accounts
    FROM $account_usage
    WHERE usage_date NOTNULL AND feature_name NOTNULL
)
GROUP BY feature_name, month_date
