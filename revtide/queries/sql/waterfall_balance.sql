SELECT
    calendar_month,
    start_of_period_mrr,
    end_of_period_mrr,
    net_new_mrr,
    abs(start_of_period_mrr + net_new_mrr - end_of_period_mrr) AS diff,
    (diff > 0.01) IS NOT TRUE AS balanced
FROM mrr_waterfall
