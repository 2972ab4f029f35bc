WITH unclipped AS (
    SELECT customer_id, month, last_day(month) + 1 AS next_month, sum(mrr) AS mrr FROM all_order_months GROUP BY ALL
)
SELECT
    calendar_month,
    sum(was) AS start_of_period_mrr,
    sum(if(was = 0, became, 0)) AS new_mrr,
    sum(if(was > 0 AND became > was, became - was, 0)) AS expansion_mrr,
    sum(if(became > 0 AND became < was, became - was, 0)) AS contraction_mrr,
    sum(if(became = 0, -was, 0)) AS lost_mrr,
    sum(became) AS end_of_period_mrr,
    sum(if(was >= 0 AND became >= 0, became - was, 0)) AS net_new_mrr,
    count(customer_id) AS active_customers
FROM (
    SELECT
        coalesce(later.customer_id, earlier.customer_id) AS customer_id,
        strftime(coalesce(later.month, earlier.next_month), '%Y-%m') AS calendar_month,
        coalesce(earlier.mrr, 0) AS was,
        if(later.month IS NULL, 0, later.mrr) AS became
    FROM unclipped AS later
    FULL JOIN unclipped AS earlier ON earlier.customer_id = later.customer_id AND earlier.next_month = later.month
)
WHERE greatest(was, became) > 0
GROUP BY calendar_month
