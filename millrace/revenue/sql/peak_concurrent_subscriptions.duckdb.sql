-- The number of open subscriptions rises only on a start date, so the peak begins on one.
WITH valid AS (
    FROM raw_subscriptions WHERE start_date NOTNULL AND (end_date < start_date) IS NOT TRUE
), levels AS (
    SELECT
        starts.account_id,
        day,
        count(*) FILTER (start_date = day) AS started,
        count(*) FILTER ((end_date < day) IS NOT TRUE) AS open
    FROM (SELECT DISTINCT account_id, start_date AS day FROM valid) AS starts
    JOIN valid ON valid.account_id = starts.account_id AND start_date <= day
    GROUP BY ALL
)
SELECT
    account_id,
    sum(started)::BIGINT AS subscription_count,
    max(open) AS peak_concurrent,
    first(day ORDER BY open DESC, day) AS peak_first_day
FROM levels
GROUP BY ALL
