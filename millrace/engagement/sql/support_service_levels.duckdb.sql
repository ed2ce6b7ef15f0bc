SELECT
    date_trunc('month', submitted_at)::DATE AS submitted_month,
    priority,
    count(*) AS ticket_count,
    count(closed_at) AS resolved_count,
    count(*) FILTER (escalation_flag) AS escalated_count,
    quantile_cont(minutes, 0.5) FILTER (minutes >= 0) AS median_response_minutes,
    quantile_cont(minutes, 0.9) FILTER (minutes >= 0) AS p90_response_minutes,
    quantile_cont(hours, 0.5) FILTER (hours >= 0) AS median_resolution_hours,
    quantile_cont(hours, 0.9) FILTER (hours >= 0) AS p90_resolution_hours,
    avg(satisfaction_score) AS avg_satisfaction_score
FROM (SELECT *, first_response_time_minutes AS minutes, resolution_time_hours AS hours FROM raw_support_tickets)
GROUP BY ALL
