SELECT
    month_date,
    n AS paying_accounts,
    sum(mrr) AS total_mrr,
    max(mrr)::DOUBLE / total_mrr::DOUBLE AS largest_share,
    (sum(mrr) FILTER (place <= (n + 99) // 100))::DOUBLE / total_mrr::DOUBLE AS top_1_percent_share,
    (sum(mrr) FILTER (place <= (n + 9) // 10))::DOUBLE / total_mrr::DOUBLE AS top_10_percent_share,
    sum(down_to_here - place * mrr)::DOUBLE / n / total_mrr::DOUBLE AS gini
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY month_date) AS n,
        row_number() OVER largest_first AS place,
        sum(mrr) OVER largest_first AS down_to_here
    FROM $int_account_monthly_mrr
    WHERE mrr > 0
    WINDOW largest_first AS (PARTITION BY month_date ORDER BY mrr DESC, account_id)
)
GROUP BY month_date, n
