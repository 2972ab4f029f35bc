SELECT
    cohort_month,
    mrr_retention_pct,
    if(mrr_retention_pct BETWEEN 70 AND 100, 'between', if(mrr_retention_pct < 70, 'below_70', 'above_100')) AS band
FROM cohort_retention
WHERE month_number = 12
