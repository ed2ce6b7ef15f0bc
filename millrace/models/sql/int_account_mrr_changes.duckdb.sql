SELECT *, $movement_type AS movement_type
FROM (
    SELECT
        account_id,
        month_date,
        lag(mrr, 1, 0) OVER timeline AS prior_mrr,
        mrr AS current_mrr,
        current_mrr - prior_mrr AS mrr_delta,
        (min(month_date) FILTER (mrr > 0) OVER timeline < month_date) IS TRUE AS had_mrr_in_earlier_month
    FROM $int_account_monthly_mrr
    WINDOW timeline AS (PARTITION BY account_id ORDER BY month_date)
)
