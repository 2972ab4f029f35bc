SELECT
    customer_id,
    calendar_month,
    if(is_covered, 'zeroed', 'ended') AS cause,
    -mrr_before AS lost_mrr,
    plans_before AS plans,
    (
        SELECT min(paid.calendar_month) FROM paying_months AS paid
        WHERE paid.customer_id = step.customer_id AND paid.month > step.month
    ) AS returned_month
FROM month_steps AS step
WHERE customer_id IS NOT NULL AND mrr_before > 0 AND (NOT is_covered OR mrr_now = 0)
