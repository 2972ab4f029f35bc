SELECT
    customer_id,
    calendar_month,
    if(is_covered, coalesce(mrr_before, 0), mrr_before) AS mrr_start,
    if(is_covered, mrr_now, 0) AS mrr_end,
    if(mrr_start = 0, greatest(mrr_end, 0), 0) AS new_mrr,
    if(mrr_start > 0, greatest(mrr_end - mrr_start, 0), 0) AS expansion_mrr,
    if(mrr_end > 0, least(mrr_end - mrr_start, 0), 0) AS contraction_mrr,
    if(NOT is_covered OR mrr_start > 0 AND mrr_end = 0, -mrr_start, 0) AS lost_mrr
FROM month_steps
