-- Customer MRR with the month also as a date.
SELECT
    customer_id,
    month,
    calendar_month,
    CAST(sum(mrr) AS DECIMAL(28, 2)) AS mrr,
    string_agg(DISTINCT plan_name, ',' ORDER BY plan_name) AS plans
FROM order_months
GROUP BY ALL
