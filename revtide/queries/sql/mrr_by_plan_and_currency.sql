SELECT
    calendar_month,
    ['plan_currency', 'plan', 'currency', 'total'][grouping(plan_name, currency) + 1] AS breakdown,
    plan_name,
    currency,
    sum(mrr) AS mrr,
    count(DISTINCT subscription_id) AS n_subscriptions,
    count(DISTINCT customer_id) AS n_customers
FROM order_months
GROUP BY calendar_month, CUBE (plan_name, currency)
