SELECT * EXCLUDE (change_id, change_type, changed_at, synced_at), change_id AS last_change_id
FROM (
    FROM (FROM raw_subscriptions UNION ALL BY NAME FROM subscription_updates)
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
WHERE change_type IS DISTINCT FROM 'delete'
