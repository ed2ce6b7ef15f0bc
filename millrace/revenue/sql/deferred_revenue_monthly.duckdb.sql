-- Every invoice is split into the twelve months it pays for; each of them leaves the balance when it is settled.
WITH invoices AS (
    SELECT
        revenue,
        last_month,
        unnest(generate_series(first_month, least(last_month, DATE '2024-12-01'), INTERVAL 1 YEAR))::DATE AS billed_in
    FROM $subscription_terms
    WHERE billing_frequency = 'annual' AND revenue > 0
), twelfths AS (
    SELECT *, least(pays_for, last_month) AS settled_in
    FROM (SELECT *, (billed_in + to_months(unnest(range(12))::INT))::DATE AS pays_for FROM invoices)
)
SELECT
    month_date,
    ifnull(sum(revenue) FILTER (billed_in < month_date), 0) AS opening_balance,
    ifnull(sum(revenue) FILTER (billed_in = month_date), 0) AS billed,
    ifnull(sum(revenue) FILTER (pays_for = month_date), 0) AS recognized,
    ifnull(sum(revenue) FILTER (settled_in = month_date AND pays_for > month_date), 0) AS released,
    ifnull(sum(revenue) FILTER (settled_in > month_date), 0) AS closing_balance
FROM $reporting_months LEFT JOIN twelfths ON month_date BETWEEN billed_in AND settled_in
GROUP BY month_date
