WITH holdings AS (
    SELECT account_id, feature_name, count(*) OVER (PARTITION BY feature_name) AS reach
    FROM $account_usage
    WHERE feature_name NOTNULL
    GROUP BY account_id, feature_name
)
SELECT
    a.feature_name AS feature_a,
    b.feature_name AS feature_b,
    a.reach AS accounts_a,
    b.reach AS accounts_b,
    count(*) AS accounts_both,
    count(*) * (SELECT count(DISTINCT account_id) FROM holdings) / (a.reach * b.reach) AS lift
FROM holdings AS a JOIN holdings AS b ON a.account_id = b.account_id AND a.feature_name < b.feature_name
GROUP BY a.feature_name, b.feature_name, a.reach, b.reach
HAVING accounts_both >= 5
