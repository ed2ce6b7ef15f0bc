WITH series AS (FROM $int_account_monthly_mrr)
SELECT
    later.month_date,
    plan_tier AS signup_plan_tier,
    count(*) AS base_accounts,
    sum(base.mrr) AS base_mrr,
    sum(later.mrr) AS current_mrr,
    current_mrr::DOUBLE / base_mrr::DOUBLE AS net_retention,
    sum(least(base.mrr, later.mrr))::DOUBLE / base_mrr::DOUBLE AS gross_retention,
    avg((later.mrr > 0)::INTEGER) AS logo_retention
FROM series AS base
JOIN raw_accounts USING (account_id)
JOIN series AS later ON later.account_id = base.account_id AND later.month_date = base.month_date + INTERVAL 1 YEAR
WHERE base.mrr > 0
GROUP BY later.month_date, plan_tier
