SELECT
    date_trunc('hour', synced_at) AS sync_hour,
    sum(deliveries)::BIGINT AS delivered_rows,
    count(*) AS changes,
    count(*) FILTER (lag_secs > 86400) AS late_changes,
    max(lag_secs) AS max_lag_secs,
    avg(lag_secs) AS avg_lag_secs
FROM (
    SELECT
        synced_at,
        count(*) AS deliveries,
        floor((epoch_us(synced_at) - epoch_us(changed_at))::DECIMAL(30, 0) * 0.000001)::BIGINT AS lag_secs
    FROM subscription_updates
    GROUP BY change_id, changed_at, synced_at
)
GROUP BY ALL
