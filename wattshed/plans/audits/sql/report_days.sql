SELECT CAST(midnight AS DATE) AS the_day
FROM generate_series(DATE '2022-07-01', DATE '2023-06-30', INTERVAL 1 DAY) AS days(midnight)
