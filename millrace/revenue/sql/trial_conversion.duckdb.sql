WITH trials AS (
    SELECT account_id, min(start_date) AS trial_start FROM raw_subscriptions WHERE is_trial GROUP BY ALL
), outcomes AS (
    SELECT
        *,
        (
            SELECT min(start_date - trial_start)
            FROM raw_subscriptions
            WHERE account_id = trials.account_id
                AND is_trial IS NOT TRUE AND mrr_amount > 0 AND start_date - trial_start BETWEEN 0 AND 60
        ) AS days
    FROM trials
    WHERE trial_start NOTNULL
)
SELECT
    date_trunc('month', trial_start)::DATE AS trial_month,
    referral_source,
    count(*) AS trial_accounts,
    count(days) AS converted_accounts,
    count(days) / count(*) AS conversion_rate,
    avg(days) AS avg_days_to_convert
FROM outcomes JOIN raw_accounts USING (account_id)
GROUP BY ALL
