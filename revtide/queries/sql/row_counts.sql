SELECT 'users' AS relation, count(*) AS n_rows FROM users
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
UNION ALL SELECT 'billing_orders', count(*) FROM billing_orders
UNION ALL SELECT 'subscription_changes', count(*) FROM subscription_changes
UNION ALL SELECT 'order_files', count(*) FROM order_files
