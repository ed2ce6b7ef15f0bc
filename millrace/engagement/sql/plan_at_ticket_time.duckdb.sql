SELECT
    ticket_id,
    tickets.account_id,
    first(terms.subscription_id ORDER BY start_date DESC, terms.subscription_id DESC) AS subscription_id,
    first(terms.plan_tier ORDER BY start_date DESC, terms.subscription_id DESC) AS plan_tier,
    count(terms.subscription_id) AS active_subscriptions,
    ifnull(sum(revenue), 0) AS mrr_at_submission
FROM raw_support_tickets AS tickets
LEFT JOIN $subscription_terms AS terms
    ON terms.account_id = tickets.account_id
    AND submitted_at::DATE BETWEEN start_date AND ifnull(end_date, DATE '9999-12-31')
GROUP BY ticket_id, tickets.account_id
