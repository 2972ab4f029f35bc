SELECT *, sum(mrr_due) OVER (PARTITION BY plan_name ORDER BY due_month) AS cumulative_mrr_due
FROM (
    SELECT
        strftime(end_date, '%Y-%m') AS due_month,
        plan_name,
        count(DISTINCT subscription_id) AS n_subscriptions,
        count(DISTINCT customer_id) AS n_customers,
        coalesce(sum(mrr), 0) AS mrr_due
    FROM order_months
    WHERE calendar_month = '2026-06'
    GROUP BY ALL
)
