SELECT
    calendar_month,
    unnest(['end_of_period_mrr', 'active_customers', 'new_mrr', 'expansion_mrr', 'contraction_mrr', 'lost_mrr'])
        AS series,
    unnest([end_of_period_mrr, active_customers, new_mrr, expansion_mrr, contraction_mrr, lost_mrr]) AS value
FROM mrr_waterfall
