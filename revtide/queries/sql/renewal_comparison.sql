SELECT
    cohort_month,
    any_value(mrr_retention_pct) FILTER (month_number = 12) AS pct_12,
    any_value(mrr_retention_pct) FILTER (month_number = 24) AS pct_24,
    pct_24 - pct_12 AS change_points
FROM cohort_retention
GROUP BY cohort_month
