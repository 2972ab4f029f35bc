-- The default calendar.
SELECT CAST(first_day AS DATE) AS month, strftime(first_day, '%Y-%m') AS calendar_month
FROM generate_series(DATE '2023-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS series (first_day)
