-- The usage rows of known subscriptions, with their account and month.
SELECT raw_feature_usage.*, account_id, date_trunc('month', usage_date)::DATE AS month_date
FROM raw_feature_usage JOIN raw_subscriptions USING (subscription_id)
