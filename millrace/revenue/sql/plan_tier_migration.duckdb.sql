WITH dearest AS (
    SELECT account_id, month_date, if(plan_tier IN ('Basic', 'Pro', 'Enterprise'), plan_tier, 'other') AS tier
    FROM $int_subscription_monthly
    WHERE mrr_amount > 0
    QUALIFY row_number() OVER (PARTITION BY account_id, month_date ORDER BY mrr_amount DESC, subscription_id DESC) = 1
), moves AS (
    SELECT
        month_date,
        lag(ifnull(tier, 'none')) OVER (PARTITION BY account_id ORDER BY month_date) AS from_tier,
        ifnull(tier, 'none') AS to_tier
    FROM $int_account_monthly_mrr LEFT JOIN dearest USING (account_id, month_date)
)
SELECT *, count(*) AS account_count
FROM moves
WHERE from_tier NOTNULL AND (from_tier, to_tier) <> ('none', 'none')
GROUP BY ALL
