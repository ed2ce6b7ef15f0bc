-- The days of the default window.
SELECT DATE '2023-01-01' + n::INTEGER AS day_date FROM range(731) AS numbers(n)
