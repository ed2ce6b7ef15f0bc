SELECT
    dimension,
    segment,
    month_date,
    sum(prior_mrr) AS beginning_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'new'), 0) AS new_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'expansion'), 0) AS expansion_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'contraction'), 0) AS contraction_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'churn'), 0) AS churned_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'reactivation'), 0) AS reactivation_mrr,
    sum(current_mrr) AS ending_mrr
FROM $int_account_mrr_changes
JOIN (
    SELECT
        account_id,
        unnest(['industry', 'country', 'signup_plan_tier', 'referral_source']) AS dimension,
        unnest([industry, country, plan_tier, referral_source]) AS segment
    FROM raw_accounts
) USING (account_id)
GROUP BY ALL
