SELECT
    cohort_month,
    month_number,
    coalesce(retained_customers, 0) AS retained_customers,
    coalesce(retained_mrr, 0) AS retained_mrr,
    grid.cohort_mrr_month0,
    grid.cohort_size,
    coalesce(mrr_retention_pct, 0) AS mrr_retention_pct
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY cohort_month ORDER BY month) - 1 AS INT) AS month_number
    FROM cohort_baseline JOIN reported_months ON calendar_month >= cohort_month
) AS grid
LEFT JOIN cohort_retention USING (cohort_month, month_number)
