WITH grid AS (
    SELECT account_id, unnest(generate_series(window_start, DATE '2025-02-01', INTERVAL 1 MONTH))::DATE AS month_date
    FROM (SELECT account_id, date_trunc('month', min(signup_date) OVER ()) AS window_start FROM raw_accounts)
), changes AS (
    SELECT
        month_date,
        sum(ifnull(revenue, 0)) AS current_mrr,
        lag(current_mrr, 1, 0) OVER timeline AS prior_mrr,
        current_mrr - prior_mrr AS mrr_delta,
        (min(month_date) FILTER (current_mrr > 0) OVER timeline < month_date) IS TRUE AS had_mrr_in_earlier_month
    FROM grid
    LEFT JOIN $subscription_terms AS terms
        ON terms.account_id = grid.account_id AND month_date BETWEEN first_month AND last_month
    GROUP BY grid.account_id, month_date
    WINDOW timeline AS (PARTITION BY grid.account_id ORDER BY month_date)
)
SELECT
    month_date,
    sum(prior_mrr) AS beginning_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'new'), 0) AS new_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'expansion'), 0) AS expansion_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'contraction'), 0) AS contraction_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'churn'), 0) AS churned_mrr,
    ifnull(sum(mrr_delta) FILTER (movement_type = 'reactivation'), 0) AS reactivation_mrr,
    sum(current_mrr) AS ending_mrr
FROM (SELECT *, $movement_type AS movement_type FROM changes)
GROUP BY month_date
