SELECT strftime(unnest(generate_series(min(start_month), max(end_month), INTERVAL 1 MONTH)), '%Y-%m') AS calendar_month
FROM term_orders
WHERE start_month < end_month
