SELECT
    churn_event_id,
    account_id,
    churn_date,
    count(*) AS escalated_count,
    first(ticket_id ORDER BY submitted_at DESC, ticket_id DESC) AS last_ticket_id
FROM raw_churn_events JOIN raw_support_tickets USING (account_id)
WHERE escalation_flag AND submitted_at::DATE BETWEEN churn_date - 30 AND churn_date
GROUP BY ALL
