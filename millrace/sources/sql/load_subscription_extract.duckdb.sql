SELECT
    line_id,
    fields[1]::BIGINT AS subscription_id,
    fields[2]::BIGINT AS account_id,
    fields[3]::DATE AS start_date,
    fields[4]::DATE AS end_date,
    fields[5] AS plan_tier,
    fields[6]::INTEGER AS seats,
    fields[7]::DECIMAL(18, 2) AS mrr_amount,
    fields[8]::DECIMAL(18, 2) AS arr_amount,
    fields[9]::BOOLEAN AS is_trial,
    fields[10]::BOOLEAN AS upgrade_flag,
    fields[11]::BOOLEAN AS downgrade_flag,
    fields[12]::BOOLEAN AS churn_flag,
    fields[13] AS billing_frequency,
    fields[14]::BOOLEAN AS auto_renew_flag
FROM $checked_records
WHERE file_name = 'subscriptions.csv' AND is_readable
