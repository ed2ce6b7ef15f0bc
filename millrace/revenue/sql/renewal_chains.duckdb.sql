WITH RECURSIVE episodes AS (
    SELECT
        subscription_id,
        account_id,
        start_date,
        (
            SELECT max(subscription_id)
            FROM raw_subscriptions
            WHERE account_id = later.account_id AND end_date = later.start_date - 1 AND start_date <= end_date
        ) AS predecessor_id
    FROM raw_subscriptions AS later
), chains AS (
    SELECT
        subscription_id, account_id, predecessor_id,
        subscription_id AS root_id, 0 AS depth, start_date AS contract_start
    FROM episodes
    WHERE predecessor_id ISNULL
    UNION ALL
    SELECT episodes.* EXCLUDE (start_date), root_id, depth + 1, contract_start
    FROM episodes JOIN chains ON episodes.predecessor_id = chains.subscription_id
)
FROM chains
