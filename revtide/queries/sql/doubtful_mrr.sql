-- The model is worked out again with the repeats taken out of the orders, and then out of both tables.
WITH single_orders AS (
    SELECT * FROM billing_orders
    QUALIFY order_id IS NULL
        OR row_number() OVER (PARTITION BY order_id, subscription_id, order_date, gross_amount, checkout_metadata) = 1
),
single_terms AS (SELECT DISTINCT * FROM subscriptions)
SELECT
    calendar_month,
    coalesce(reported, 0) AS reported_mrr,
    coalesce(reported - orders_once, 0) AS redelivered_order_mrr,
    coalesce(orders_once - all_once, 0) AS repeated_term_mrr,
    coalesce(overdue, 0) AS past_month_12_mrr,
    coalesce(all_once, 0) - past_month_12_mrr AS remaining_mrr
FROM reported_months
LEFT JOIN (SELECT month, sum(mrr) AS reported FROM order_months GROUP BY month) USING (month)
LEFT JOIN (
    WITH billing_orders AS (SELECT * FROM single_orders)
    SELECT month, sum(mrr) AS orders_once FROM ({{order_months}}) GROUP BY month
) USING (month)
LEFT JOIN (
    WITH billing_orders AS (SELECT * FROM single_orders), subscriptions AS (SELECT * FROM single_terms)
    SELECT month, sum(mrr) AS all_once, sum(mrr) FILTER (month >= start_month + INTERVAL 1 YEAR) AS overdue
    FROM ({{order_months}})
    GROUP BY month
) USING (month)
