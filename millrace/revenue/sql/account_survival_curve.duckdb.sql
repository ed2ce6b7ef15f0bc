SELECT
    plan_tier AS signup_plan_tier,
    tenure::INTEGER AS tenure_months,
    count(*) AS at_risk,
    count(*) FILTER (tenure = paid_months AND NOT is_open) AS lost,
    product(1 - lost / at_risk) OVER (PARTITION BY plan_tier ORDER BY tenure) AS survival
FROM (
    SELECT *, unnest(generate_series(1, paid_months)) AS tenure
    FROM $paying_spells JOIN raw_accounts USING (account_id)
    WHERE spell_no = 1 AND first_month > DATE '2023-01-01'
)
GROUP BY plan_tier, tenure
