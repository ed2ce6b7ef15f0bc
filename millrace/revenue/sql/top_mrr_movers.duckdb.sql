SELECT
    month_date,
    movement_type,
    (row_number() OVER (bucket ORDER BY abs(mrr_delta) DESC, account_id))::INTEGER AS rank_no,
    account_id,
    account_name,
    mrr_delta,
    mrr_delta::DOUBLE / (sum(mrr_delta) OVER bucket)::DOUBLE AS bucket_share
FROM $int_account_mrr_changes JOIN raw_accounts USING (account_id)
WHERE movement_type NOT IN ('retained', 'no_activity')
WINDOW bucket AS (PARTITION BY month_date, movement_type)
QUALIFY rank_no <= 10
