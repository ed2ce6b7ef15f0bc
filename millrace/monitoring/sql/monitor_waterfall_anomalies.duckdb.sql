WITH buckets AS (
    SELECT month_date, movement_type, ifnull(sum(mrr_delta), 0) AS amount
    FROM (
        SELECT *, unnest(['new', 'expansion', 'contraction', 'churn', 'reactivation']) AS movement_type
        FROM $reporting_months
    )
    LEFT JOIN $int_account_mrr_changes USING (month_date, movement_type)
    GROUP BY ALL
)
SELECT
    *,
    avg(amount) OVER earlier AS baseline_mean,
    stddev_samp(amount) OVER earlier AS baseline_stddev,
    (amount - baseline_mean) / nullif(baseline_stddev, 0) AS z_score,
    ifnull(abs(z_score) > 3, amount <> max(amount) OVER earlier) AS is_anomaly
FROM buckets
WINDOW earlier AS (PARTITION BY movement_type ORDER BY month_date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
QUALIFY month_date >= DATE '2023-08-01'
