WITH usage AS (
    FROM $fct_feature_usage_monthly
), tickets AS (
    SELECT
        account_id,
        date_trunc('month', submitted_at)::DATE AS month_date,
        count(*) AS submitted,
        count(*) FILTER (escalation_flag) AS escalated,
        avg(satisfaction_score) AS satisfaction
    FROM raw_support_tickets
    GROUP BY ALL
), paying AS (
    SELECT *, lead(mrr) OVER (PARTITION BY account_id ORDER BY month_date) AS next_mrr
    FROM $int_account_monthly_mrr
    QUALIFY mrr > 0
)
SELECT
    paying.account_id,
    paying.month_date,
    mrr,
    ifnull(usage.total_usage_events, 0) AS usage_events,
    ifnull(earlier.total_usage_events, 0) AS prior_usage_events,
    ifnull(usage.total_errors, 0) AS usage_errors,
    ifnull(submitted, 0) AS ticket_count,
    ifnull(escalated, 0) AS escalated_count,
    satisfaction AS avg_satisfaction_score,
    if(next_mrr = 0, 'churn', ['contraction', 'retained', 'expansion'][sign(next_mrr - mrr) + 2]) AS next_month_outcome
FROM paying
LEFT JOIN usage USING (account_id, month_date)
LEFT JOIN tickets USING (account_id, month_date)
LEFT JOIN usage AS earlier
    ON earlier.account_id = paying.account_id AND earlier.month_date = paying.month_date - INTERVAL 1 MONTH
