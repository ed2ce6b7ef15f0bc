WITH logged AS (
    SELECT account_id, month_date FROM $monthly_churn_event
), marks AS (
    SELECT
        month_date,
        movement_type = 'churn' AS churns,
        lead(churns, 1, false) OVER (PARTITION BY account_id ORDER BY month_date) AS churns_next,
        EXISTS (FROM logged WHERE account_id = c.account_id AND month_date = c.month_date) AS is_logged,
        EXISTS (FROM logged WHERE account_id = c.account_id AND month_date = c.month_date - INTERVAL 1 MONTH)
            AS was_logged
    FROM $int_account_mrr_changes AS c
)
SELECT
    month_date,
    count(*) FILTER (churns) AS churned_accounts,
    count(*) FILTER (churns AND is_logged) AS logged_same_month,
    count(*) FILTER (churns AND NOT is_logged AND was_logged) AS logged_month_before,
    churned_accounts - logged_same_month - logged_month_before AS unlogged,
    count(*) FILTER (is_logged AND NOT churns AND NOT churns_next) AS logged_without_churn
FROM $reporting_months LEFT JOIN marks USING (month_date)
GROUP BY month_date
