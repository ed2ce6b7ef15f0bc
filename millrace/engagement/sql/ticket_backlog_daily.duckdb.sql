WITH tickets AS (
    SELECT
        if(priority IN ('low', 'medium', 'high', 'urgent'), priority, 'other') AS queue,
        submitted_at::DATE AS opened_on,
        closed_at::DATE AS closed_on
    FROM raw_support_tickets
    WHERE (closed_at < submitted_at) IS NOT TRUE
)
SELECT
    day_date,
    priority,
    count(*) FILTER (opened_on = day_date) AS opened,
    count(*) FILTER (closed_on = day_date) AS closed,
    count(opened_on) - closed AS backlog
FROM (SELECT *, unnest(['low', 'medium', 'high', 'urgent', 'other']) AS priority FROM $reporting_days)
LEFT JOIN tickets ON queue = priority AND day_date BETWEEN opened_on AND ifnull(closed_on, DATE '9999-12-31')
GROUP BY day_date, priority
