SELECT
    ticket_id, account_id, industry, current_plan_tier, submitted_at, closed_at,
    date_trunc('month', submitted_at)::DATE AS submitted_month,
    tickets.* EXCLUDE (ticket_id, account_id, submitted_at, closed_at)
FROM $stg_support_tickets AS tickets LEFT JOIN $dim_accounts USING (account_id)
