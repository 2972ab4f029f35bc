SELECT 'users' AS relation, count(*) AS n_rows FROM users
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
UNION ALL SELECT 'billing_orders', count(*) FROM billing_orders
UNION ALL SELECT 'calendar_months', count(*) FROM reported_months
UNION ALL SELECT 'stg_orders', count(*) FROM net_orders
UNION ALL SELECT 'stg_subscriptions', count(*) FROM priced_subscriptions
UNION ALL SELECT 'int_sub_months', count(*) FROM subscription_months
UNION ALL SELECT 'int_customer_mrr', count(*) FROM customer_mrr
UNION ALL SELECT 'mrr_movements_raw', count(*) FROM customer_movements
UNION ALL SELECT 'mrr_movements_deduped', count(*) FROM movements_dedup
UNION ALL SELECT 'mart_mrr_movements', count(*) FROM mrr_waterfall
UNION ALL SELECT 'customer_cohorts', count(*) FROM cohort_assignment
UNION ALL SELECT 'cohort_customer_months', count(*) FROM cohort_activity
UNION ALL SELECT 'mart_cohort_retention', count(*) FROM cohort_retention
