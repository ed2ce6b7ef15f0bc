-- The last churn event of each account and month.
FROM (SELECT *, date_trunc('month', churn_date)::DATE AS month_date FROM raw_churn_events)
QUALIFY row_number() OVER (PARTITION BY account_id, month_date ORDER BY churn_date DESC, churn_event_id DESC) = 1
