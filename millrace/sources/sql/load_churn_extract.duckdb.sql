SELECT
    line_id,
    fields[1]::BIGINT AS churn_event_id,
    fields[2]::BIGINT AS account_id,
    fields[3]::DATE AS churn_date,
    fields[4] AS reason_code,
    fields[5]::DECIMAL(18, 2) AS refund_amount_usd,
    fields[6]::BOOLEAN AS preceding_upgrade_flag,
    fields[7]::BOOLEAN AS preceding_downgrade_flag,
    fields[8]::BOOLEAN AS is_reactivation,
    fields[9] AS feedback_text
FROM $checked_records
WHERE file_name = 'churn_events.csv' AND is_readable
