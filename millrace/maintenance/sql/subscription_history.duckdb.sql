WITH states AS (
    SELECT
        subscription_id,
        changed_at AS valid_from,
        if(change_type = 'delete', NULL, struct_pack(account_id, start_date, end_date, plan_tier, seats, mrr_amount))
            AS terms
    FROM (FROM raw_subscriptions UNION ALL BY NAME FROM subscription_updates)
    QUALIFY row_number() OVER (PARTITION BY subscription_id, changed_at ORDER BY change_id DESC) = 1
), changes AS (
    FROM states
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY subscription_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    subscription_id,
    (count(terms) OVER timeline)::INTEGER AS version_no,
    terms.*,
    valid_from,
    lead(valid_from) OVER timeline AS valid_to,
    valid_to ISNULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY subscription_id ORDER BY valid_from NULLS FIRST)
QUALIFY terms NOTNULL
