SELECT
    period_type,
    period_start,
    sum(prior_mrr) FILTER (month_date = period_start) AS beginning_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'new'), 0) AS new_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'expansion'), 0) AS expansion_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'contraction'), 0) AS contraction_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'churn'), 0) AS churned_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'reactivation'), 0) AS reactivation_mrr,
    sum(current_mrr) FILTER (month(month_date) % if(period_type = 'year', 12, 3) = 0) AS ending_mrr,
    count(DISTINCT account_id) FILTER (movement_type = 'churn') AS churned_accounts
FROM (
    SELECT *, date_trunc(period_type, month_date)::DATE AS period_start
    FROM (SELECT *, unnest(['quarter', 'year']) AS period_type FROM $int_account_mrr_changes)
)
GROUP BY ALL
