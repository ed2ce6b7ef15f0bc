-- Subscriptions with the first and last month that they touch, and what they add to revenue.
SELECT
    *,
    date_trunc('month', start_date)::DATE AS first_month,
    date_trunc('month', ifnull(end_date, DATE '9999-12-31'))::DATE AS last_month,
    if(is_trial IS TRUE, 0, ifnull(mrr_amount, 0)) AS revenue
FROM raw_subscriptions
