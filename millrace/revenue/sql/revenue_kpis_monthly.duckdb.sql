WITH totals AS (
    SELECT
        month_date,
        sum(current_mrr) AS mrr,
        sum(prior_mrr)::DOUBLE AS previous_mrr,
        count(*) FILTER (current_mrr > 0) AS paying_accounts,
        count(*) FILTER (prior_mrr > 0) AS previous_accounts,
        count(*) FILTER (movement_type = 'churn') AS churned_accounts,
        ifnull(sum(abs(mrr_delta)) FILTER (movement_type IN ('churn', 'contraction')), 0)::DOUBLE AS losses,
        ifnull(sum(mrr_delta) FILTER (movement_type IN ('new', 'expansion', 'reactivation')), 0)::DOUBLE AS gains
    FROM $int_account_mrr_changes
    GROUP BY ALL
)
SELECT
    month_date,
    (mrr * 12)::DECIMAL(38, 2) AS annual_run_rate,
    paying_accounts,
    mrr::DOUBLE / nullif(paying_accounts, 0) AS mrr_per_account,
    churned_accounts / nullif(previous_accounts, 0) AS logo_churn_rate,
    losses / nullif(previous_mrr, 0) AS gross_churn_rate,
    gains / nullif(losses, 0) AS quick_ratio
FROM totals
