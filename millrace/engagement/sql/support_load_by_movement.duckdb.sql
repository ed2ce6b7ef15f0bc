SELECT
    ['none', 'one', 'few', 'few', 'few', 'many'][least(ticket_count, 5) + 1] AS ticket_band,
    escalated_count > 0 AS escalated,
    count(*) AS account_months,
    avg((next_month_outcome = 'churn')::INTEGER) AS churn_rate,
    avg((next_month_outcome = 'contraction')::INTEGER) AS contraction_rate,
    avg((next_month_outcome = 'expansion')::INTEGER) AS expansion_rate
FROM $account_health_monthly
WHERE month_date < DATE '2024-12-01'
GROUP BY ALL
