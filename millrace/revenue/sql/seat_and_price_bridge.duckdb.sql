WITH paid_seats AS (
    SELECT account_id, month_date AS seat_month, sum(seats) AS seats, count(seats) < count(*) AS has_unknown
    FROM $int_subscription_monthly
    WHERE is_trial IS NOT TRUE
    GROUP BY ALL
), moves AS (
    SELECT
        changes.*,
        (later.has_unknown OR earlier.has_unknown) IS TRUE AS is_unattributed,
        CASE WHEN NOT is_unattributed AND later.seats > 0 AND earlier.seats > 0 THEN later.seats - earlier.seats END
            AS added_seats,
        (prior_mrr * 100)::HUGEINT * added_seats // earlier.seats AS seat_cents
    FROM $int_account_mrr_changes AS changes
    LEFT JOIN paid_seats AS later ON later.account_id = changes.account_id AND later.seat_month = month_date
    LEFT JOIN paid_seats AS earlier
        ON earlier.account_id = changes.account_id AND earlier.seat_month + INTERVAL 1 MONTH = month_date
    WHERE movement_type IN ('expansion', 'contraction')
)
SELECT
    month_date,
    movement_type,
    count(*) AS account_count,
    ifnull(sum(added_seats), 0)::BIGINT AS seat_change,
    sum(moves.mrr_delta) AS mrr_delta,
    (ifnull(sum(seat_cents), 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS seat_effect,
    ifnull(sum(moves.mrr_delta) FILTER (NOT is_unattributed), 0) - seat_effect AS price_effect,
    ifnull(sum(moves.mrr_delta) FILTER (is_unattributed), 0) AS unattributed_mrr
FROM moves
GROUP BY month_date, movement_type
