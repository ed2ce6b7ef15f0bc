WITH active AS (
    SELECT account_id, month_date, revenue, CASE
        WHEN accounts.account_id IS NULL THEN 'unknown_account'
        WHEN accounts.plan_tier NOT IN ('Basic', 'Pro', 'Enterprise') THEN 'invalid_account'
        WHEN mrr_amount < 0 THEN 'negative_amount'
        WHEN billing_frequency NOT IN ('monthly', 'annual') THEN 'invalid_billing'
    END AS reason
    FROM $subscription_terms
    LEFT JOIN raw_accounts AS accounts USING (account_id)
    JOIN $reporting_months ON month_date BETWEEN first_month AND last_month
), grid AS (
    SELECT *, unnest([true, false]) AS is_certified
    FROM (
        SELECT account_id, unnest((SELECT list(month_date) FROM $reporting_months)) AS month_date
        FROM raw_accounts
        WHERE (plan_tier IN ('Basic', 'Pro', 'Enterprise')) IS NOT FALSE
    )
), levels AS (
    SELECT grid.*, ifnull(sum(revenue) FILTER (reason IS NULL OR NOT is_certified), 0) AS current_mrr
    FROM grid LEFT JOIN active USING (account_id, month_date)
    GROUP BY ALL
), changes AS (
    SELECT
        *,
        lag(current_mrr, 1, 0) OVER timeline AS prior_mrr,
        current_mrr - prior_mrr AS mrr_delta,
        (min(month_date) FILTER (current_mrr > 0) OVER timeline < month_date) IS TRUE AS had_mrr_in_earlier_month
    FROM levels
    WINDOW timeline AS (PARTITION BY account_id, is_certified ORDER BY month_date)
), reclassified AS (
    SELECT month_date FROM changes GROUP BY account_id, month_date HAVING count(DISTINCT $movement_type) > 1
)
SELECT
    month_date,
    ifnull(sum(revenue), 0) AS source_mrr,
    ifnull(sum(revenue) FILTER (reason = 'unknown_account'), 0) AS unknown_account_mrr,
    ifnull(sum(revenue) FILTER (reason = 'invalid_account'), 0) AS invalid_account_mrr,
    ifnull(sum(revenue) FILTER (reason = 'negative_amount'), 0) AS negative_amount_mrr,
    ifnull(sum(revenue) FILTER (reason = 'invalid_billing'), 0) AS invalid_billing_mrr,
    ifnull(sum(revenue) FILTER (reason IS NULL), 0) AS certified_mrr,
    (SELECT count(*) FROM reclassified WHERE reclassified.month_date = months.month_date) AS reclassified_accounts
FROM $reporting_months AS months LEFT JOIN active USING (month_date)
GROUP BY months.month_date
