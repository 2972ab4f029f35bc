SELECT 'orphan_order' AS issue, count(*) AS n_rows FROM billing_orders ANTI JOIN subscriptions USING (subscription_id)
UNION ALL SELECT 'bad_metadata', count(*) FROM unpacked_orders WHERE NOT is_object
UNION ALL SELECT 'missing_tax', count(*) FROM unpacked_orders WHERE is_object AND NOT has_tax
UNION ALL SELECT 'unreadable_tax', count(*) FROM unpacked_orders WHERE tax_rate IS NULL
UNION ALL SELECT 'unusable_rate', count(*) FROM unpacked_orders WHERE (exchange_rate > 0) IS NOT TRUE
UNION ALL
SELECT 'unreadable_order_date', count(*) FROM billing_orders JOIN utc_days ON written = order_date WHERE utc_day IS NULL
UNION ALL SELECT 'untidy_plan', count(*) FROM clean_terms WHERE plan_name <> raw_plan_name
UNION ALL SELECT 'low_licenses', count(*) FROM clean_terms WHERE raw_licenses < 1
UNION ALL SELECT 'unreadable_term_date', count(*) FROM clean_terms WHERE has_unreadable_date
UNION ALL SELECT 'country_alias', count(*) FROM users WHERE country IN ('US', 'DE')
