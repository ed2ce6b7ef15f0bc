WITH spells AS (
    SELECT
        account_id,
        min(month_date) AS first_month,
        max(month_date) AS last_month,
        count(*)::INTEGER AS paid_months,
        sum(mrr) AS revenue,
        max(mrr) AS peak_mrr
    FROM (
        SELECT *, count(*) FILTER (mrr <= 0) OVER (PARTITION BY account_id ORDER BY month_date) AS unpaid_so_far
        FROM $int_account_monthly_mrr
    )
    WHERE mrr > 0
    GROUP BY account_id, unpaid_so_far
)
SELECT
    account_id,
    (row_number() OVER timeline)::INTEGER AS spell_no,
    * EXCLUDE (account_id),
    (date_diff('month', lag(last_month) OVER timeline, first_month) - 1)::INTEGER AS pause_months,
    last_month = DATE '2024-12-01' AS is_open
FROM spells
WINDOW timeline AS (PARTITION BY account_id ORDER BY first_month)
