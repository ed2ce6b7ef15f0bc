WITH paid AS (
    SELECT
        *,
        end_date - start_date + 1 AS days,
        billing_frequency IS DISTINCT FROM 'annual' OR abs(days - 365.25 * greatest(round(days / 365.25), 1)) <= 7
            AS is_due
    FROM $subscription_terms
    WHERE revenue > 0 AND start_date <= ifnull(end_date, start_date)
), last_days AS (
    SELECT
        account_id,
        end_date,
        last_month,
        count(*) FILTER (is_due) AS due_endings,
        ifnull(sum(revenue) FILTER (is_due), 0) AS due,
        count(*) FILTER (NOT is_due) AS mid_term_endings,
        ifnull(sum(revenue) FILTER (NOT is_due), 0) AS mid_term
    FROM paid
    WHERE last_month IN $reporting_months
    GROUP BY account_id, end_date, last_month
), compared AS (
    SELECT *, greatest(0, (
        SELECT ifnull(sum(revenue), 0) FROM paid
        WHERE paid.account_id = last_days.account_id AND paid.start_date = last_days.end_date + 1
    ) - mid_term) AS taken_up
    FROM last_days
)
SELECT
    last_month AS month_date,
    sum(due_endings)::BIGINT AS due_subscriptions,
    sum(due) AS due_mrr,
    sum(least(due, taken_up)) AS renewed_mrr,
    ifnull(sum(due - taken_up) FILTER (taken_up > 0 AND taken_up < due), 0) AS reduced_mrr,
    ifnull(sum(due) FILTER (taken_up = 0), 0) AS lapsed_mrr,
    ifnull(sum(taken_up - due) FILTER (taken_up > due AND due > 0), 0) AS upsold_mrr,
    renewed_mrr::DOUBLE / nullif(due_mrr, 0)::DOUBLE AS renewal_rate,
    sum(mid_term_endings)::BIGINT AS mid_term_subscriptions,
    sum(mid_term) AS mid_term_mrr
FROM compared
GROUP BY last_month
