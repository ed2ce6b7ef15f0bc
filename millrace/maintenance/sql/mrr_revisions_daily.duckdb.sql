-- The subscriptions as they stood at the end of every day with changes, and the months' MRR computed from each state.
WITH days AS (
    SELECT changed_at::DATE AS changed_on FROM subscription_updates UNION SELECT DATE '0001-01-01'
), states AS (
    FROM (
        FROM raw_subscriptions WHERE subscription_id IN (SELECT subscription_id FROM subscription_updates)
        UNION ALL BY NAME
        FROM subscription_updates
    )
    JOIN days ON ifnull(changed_at::DATE, DATE '0001-01-01') <= changed_on
    QUALIFY row_number() OVER (PARTITION BY changed_on, subscription_id ORDER BY changed_at DESC, change_id DESC) = 1
), terms AS (
    WITH raw_subscriptions AS (FROM states WHERE change_type IS DISTINCT FROM 'delete') FROM $subscription_terms
), reported AS (
    SELECT month_date, changed_on, sum(revenue) AS mrr
    FROM terms JOIN raw_accounts USING (account_id)
    JOIN $reporting_months ON month_date BETWEEN first_month AND last_month
    GROUP BY ALL
), grid AS (
    SELECT changed_on, unnest((SELECT list(month_date) FROM $reporting_months)) AS month_date FROM days
)
SELECT
    month_date,
    changed_on,
    ifnull(mrr, 0) - lag(ifnull(mrr, 0)) OVER in_order AS mrr_revision,
    ifnull(mrr, 0) - first(ifnull(mrr, 0)) OVER in_order AS revised_so_far
FROM grid LEFT JOIN reported USING (month_date, changed_on)
WINDOW in_order AS (PARTITION BY month_date ORDER BY changed_on)
QUALIFY mrr_revision <> 0
