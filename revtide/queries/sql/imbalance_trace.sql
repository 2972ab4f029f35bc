SELECT
    customer_id,
    calendar_month,
    if(mrr_now IS NULL, 'positive_to_null', if(mrr_now < 0, 'positive_to_negative', 'negative_to_positive')) AS cause,
    mrr_before AS mrr_start,
    mrr_now AS mrr_end,
    coalesce(mrr_now, 0) - mrr_before AS unexplained_mrr
FROM month_steps
WHERE is_covered AND (sign(mrr_before) * sign(mrr_now) < 0 OR mrr_before > 0 AND mrr_now IS NULL)
