SELECT
    calendar_month,
    plans_before AS from_plans,
    plans_now AS to_plans,
    count(*) AS customers,
    sum(mrr_now - mrr_before) AS mrr_change
FROM month_steps
WHERE mrr_before > 0 AND mrr_now > 0 AND plans_before IS DISTINCT FROM plans_now
GROUP BY ALL
