WITH totals AS (
    SELECT
        month_date,
        ifnull(sum(prior_mrr), 0) AS beginning_mrr,
        ifnull(sum(mrr_delta) FILTER (prior_mrr > 0 OR prior_mrr = 0 AND current_mrr > 0), 0) AS net_new_mrr,
        ifnull(sum(current_mrr), 0) AS ending_mrr,
        ending_mrr - beginning_mrr - net_new_mrr AS gap,
        abs(gap) <= 0.01 AS reconciles,
        count(*) FILTER (current_mrr < 0) AS negative_accounts
    FROM $reporting_months LEFT JOIN $int_account_mrr_changes USING (month_date)
    GROUP BY month_date
)
SELECT
    *,
    (
        SELECT ifnull(sum(revenue), 0)
        FROM $subscription_terms ANTI JOIN raw_accounts USING (account_id)
        WHERE month_date BETWEEN first_month AND last_month
    ) AS unassigned_mrr
FROM totals
