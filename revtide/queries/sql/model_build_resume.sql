SELECT table_name, layer, if(layer = 'staging', 1, 2) AS built_in_run, n_rows, coalesce(amount, 0) AS control_total
FROM (
    SELECT 'stg_orders' AS table_name, 'staging' AS layer, count(*) AS n_rows, sum(net_eur) AS amount FROM net_orders
    UNION ALL SELECT 'stg_subscriptions', 'staging', count(*), sum(mrr) FROM priced_subscriptions
    UNION ALL SELECT 'int_customer_mrr', 'intermediate', count(*), sum(mrr) FROM customer_mrr
    UNION ALL SELECT 'mart_mrr_movements', 'mart', count(*), sum(end_of_period_mrr) FROM mrr_waterfall
    UNION ALL SELECT 'mart_cohort_retention', 'mart', count(*), sum(retained_mrr) FROM cohort_retention
)
