SELECT
    cohort_month,
    date_diff('month', cohort_month, month_date)::INTEGER AS months_since,
    count(*) AS cohort_accounts,
    count(*) FILTER (current_mrr > 0) AS paying_accounts,
    sum(current_mrr) AS mrr,
    paying_accounts / cohort_accounts AS account_retention,
    mrr::DOUBLE / (first(mrr) OVER (PARTITION BY cohort_month ORDER BY month_date))::DOUBLE AS mrr_retention
FROM (
    SELECT *, min(month_date) FILTER (current_mrr > 0) OVER (PARTITION BY account_id) AS cohort_month
    FROM $int_account_mrr_changes
)
WHERE month_date >= cohort_month
GROUP BY cohort_month, month_date
