-- The first days of the months of the default window.
SELECT make_date(2023 + n // 12, 1 + n % 12, 1) AS month_date FROM range(24) AS numbers(n)
