SELECT
    subscription_id, problem, account_id, mrr_amount,
    if(problem = 'entered_twice', first_id, NULL) AS first_subscription_id
FROM (
    SELECT
        *,
        unnest([
            if(start_date ISNULL, 'no_start', NULL),
            if(end_date < start_date, 'ends_before_start', NULL),
            if(mrr_amount ISNULL AND is_trial IS NOT TRUE, 'no_amount', NULL),
            if(abs(arr_amount - 12 * mrr_amount::DECIMAL(30, 2)) > 0.01, 'arr_mismatch', NULL),
            if(first_id < subscription_id, 'entered_twice', NULL)
        ]) AS problem
    FROM (
        SELECT
            *,
            min(subscription_id)
                OVER (PARTITION BY account_id, start_date, end_date, plan_tier, seats, mrr_amount, is_trial) AS first_id
        FROM raw_subscriptions
    )
)
WHERE problem NOTNULL
