WITH reported AS (
    FROM $int_account_mrr_changes
), merged AS (
    FROM $merge_subscription_updates
), restated AS (
    WITH raw_subscriptions AS (FROM merged) FROM $int_account_mrr_changes
)
SELECT
    account_id,
    month_date,
    reported.current_mrr AS mrr_before,
    restated.current_mrr AS mrr_after,
    reported.movement_type AS movement_before,
    restated.movement_type AS movement_after
FROM reported JOIN restated USING (account_id, month_date)
WHERE mrr_before <> mrr_after OR movement_before <> movement_after
