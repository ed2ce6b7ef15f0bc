WITH paying AS (
    SELECT *, len([start FOR start IN [0, 100, 250, 500, 1000, 2500, 10000] IF mrr >= start]) AS band
    FROM $int_account_monthly_mrr
    WHERE mrr > 0
), shares AS (
    SELECT month_date, band, (count(mrr) + 1) / (sum(count(mrr)) OVER (PARTITION BY month_date) + 7) AS share
    FROM (SELECT *, unnest(range(1, 8)) AS band FROM $reporting_months) LEFT JOIN paying USING (month_date, band)
    GROUP BY month_date, band
), shifts AS (
    SELECT month_date, sum((share - previous) * ln(share / previous)) AS stability_index
    FROM (SELECT *, lag(share) OVER (PARTITION BY band ORDER BY month_date) AS previous FROM shares)
    GROUP BY ALL
)
SELECT month_date, count(mrr) AS paying_accounts, median(mrr::DOUBLE) AS median_mrr, stability_index
FROM shifts LEFT JOIN paying USING (month_date)
GROUP BY ALL
