SELECT
    cohort_month,
    count(DISTINCT customer_id) AS cohort_size,
    count(*) FILTER (month_number = 12 AND mrr > 0) AS renewed_customers,
    ((2000 * renewed_customers + cohort_size) // (2 * cohort_size)) * 0.1 AS renewal_pct
FROM cohort_activity
WHERE cohort_month <= '2025-06'
GROUP BY cohort_month
