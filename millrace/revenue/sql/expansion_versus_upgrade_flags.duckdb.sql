SELECT
    month_date,
    CASE is_flagged WHEN true THEN 'flagged_upgrade' WHEN false THEN 'unflagged_start' ELSE 'other' END AS cause,
    count(*) AS account_count,
    sum(mrr_delta) AS expansion_mrr
FROM (
    SELECT
        *,
        (
            SELECT bool_or(upgrade_flag IS TRUE)
            FROM $subscription_terms
            WHERE account_id = changes.account_id
                AND is_trial IS NOT TRUE AND first_month = month_date AND last_month >= month_date
        ) AS is_flagged
    FROM $int_account_mrr_changes AS changes
    WHERE movement_type = 'expansion'
)
GROUP BY ALL
