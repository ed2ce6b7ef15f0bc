SELECT
    month_date,
    sum(prior_mrr) AS beginning_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'new'), 0) AS new_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'expansion'), 0) AS expansion_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'contraction'), 0) AS contraction_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'churn'), 0) AS churned_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'reactivation'), 0) AS reactivation_mrr,
    count(*) FILTER (movement_type = 'new') AS new_account_count,
    count(*) FILTER (movement_type = 'expansion') AS expansion_account_count,
    count(*) FILTER (movement_type = 'contraction') AS contraction_account_count,
    count(*) FILTER (movement_type = 'churn') AS churned_account_count,
    count(*) FILTER (movement_type = 'reactivation') AS reactivation_account_count,
    count(*) FILTER (current_mrr > 0) AS ending_active_account_count,
    ifnull(sum(mrr_delta) FILTER (movement_type <> 'retained'), 0) AS net_new_mrr,
    sum(current_mrr) AS ending_mrr
FROM $int_account_mrr_changes
GROUP BY month_date
