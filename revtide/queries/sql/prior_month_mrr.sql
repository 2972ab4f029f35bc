SELECT customer_id, calendar_month, mrr_now AS mrr, coalesce(mrr_before, 0) AS prior_mrr
FROM month_steps
WHERE is_covered
