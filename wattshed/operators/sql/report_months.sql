SELECT CAST(first_day AS DATE) AS the_month, last_day(first_day) AS month_end
FROM generate_series(DATE '2022-07-01', DATE '2023-06-01', INTERVAL 1 MONTH) AS months(first_day)
