SELECT
    account_id,
    count(*) AS active_subscription_count,
    ifnull(sum(mrr_amount) FILTER (is_trial IS NOT TRUE), 0) AS mrr
FROM $merge_subscription_updates
WHERE account_id NOTNULL AND start_date <= DATE '2025-02-28' AND (end_date < DATE '2025-02-01') IS NOT TRUE
GROUP BY ALL
