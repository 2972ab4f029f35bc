SELECT
    customer_id,
    calendar_month,
    max(COLUMNS(['mrr_start', 'mrr_end', 'new_mrr', 'expansion_mrr'])),
    min(COLUMNS(['contraction_mrr', 'lost_mrr']))
FROM customer_movements
GROUP BY customer_id, calendar_month
