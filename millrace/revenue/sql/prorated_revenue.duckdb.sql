SELECT
    month_date,
    billing_frequency,
    sum(revenue) AS whole_month_mrr,
    (sum(sign(cents) * ((2 * abs(cents) * covered + days) // (2 * days)))::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2)
        AS earned_revenue,
    count(*) FILTER (covered < days) AS partial_subscriptions
FROM (
    SELECT
        *,
        (revenue::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
        day(last_day(month_date)) AS days,
        greatest(least(end_date, last_day(month_date)) - greatest(start_date, month_date) + 1, 0) AS covered
    FROM $subscription_terms
    SEMI JOIN raw_accounts USING (account_id)
    JOIN $reporting_months ON month_date BETWEEN first_month AND last_month
    WHERE is_trial IS NOT TRUE
)
GROUP BY ALL
