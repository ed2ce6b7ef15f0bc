WITH counts AS (
    SELECT table_name, happened_at::DATE AS counted_day, count(*) AS counted FROM $row_times GROUP BY ALL
), days AS (
    SELECT unnest(['raw_feature_usage', 'raw_support_tickets', 'raw_churn_events']) AS table_name, day_date
    FROM $reporting_days
), weekdays AS (
    SELECT *, day_date - unnest(range(0, 57, 7))::INTEGER AS counted_day FROM days
)
SELECT
    table_name,
    day_date,
    max(ifnull(counted, 0)) FILTER (counted_day = day_date) AS row_count,
    median(ifnull(counted, 0)) FILTER (counted_day < day_date) AS baseline,
    CASE WHEN row_count < baseline / 2 THEN 'low' WHEN row_count > baseline * 1.5 THEN 'high' ELSE 'ok' END AS status
FROM weekdays LEFT JOIN counts USING (table_name, counted_day)
GROUP BY table_name, day_date
