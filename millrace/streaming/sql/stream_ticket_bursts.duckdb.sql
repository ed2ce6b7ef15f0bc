WITH tickets AS (
    SELECT *, (submitted_at < lag(submitted_at) OVER timeline + INTERVAL 6 HOUR) IS NOT TRUE AS opens_burst
    FROM raw_support_tickets
    WHERE account_id NOTNULL AND submitted_at NOTNULL
    WINDOW timeline AS (PARTITION BY account_id ORDER BY submitted_at)
)
SELECT
    account_id,
    min(submitted_at) AS burst_start,
    max(submitted_at) AS burst_end,
    count(*) AS ticket_count,
    count(*) FILTER (escalation_flag) AS escalated_count
FROM (
    SELECT *, count(*) FILTER (opens_burst) OVER (PARTITION BY account_id ORDER BY submitted_at) AS burst_no
    FROM tickets
)
GROUP BY account_id, burst_no
HAVING ticket_count > 1
