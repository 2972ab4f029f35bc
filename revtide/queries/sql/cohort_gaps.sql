SELECT
    calendar_month,
    coalesce(cohort_size, 0) AS cohort_size,
    coalesce(cohort_mrr_month0, 0) AS cohort_mrr_month0,
    cohort_month IS NULL AS is_gap
FROM reported_months LEFT JOIN cohort_baseline ON cohort_month = calendar_month
QUALIFY calendar_month BETWEEN min(cohort_month) OVER () AND max(cohort_month) OVER ()
