SELECT
    calendar_month,
    coalesce(of_customers, 0) AS customer_total,
    coalesce(of_nobody, 0) AS no_customer_mrr,
    coalesce(end_of_period_mrr, 0) AS waterfall_total,
    coalesce(of_cohorts, 0) AS cohort_total,
    coalesce(start_of_period_mrr, 0) - coalesce(lag(end_of_period_mrr) OVER (ORDER BY month), 0) AS opening_gap,
    opening_gap = 0
        AND customer_total = cohort_total + no_customer_mrr
        AND waterfall_total = cohort_total + no_customer_mrr AS agrees
FROM reported_months
LEFT JOIN mrr_waterfall USING (calendar_month)
LEFT JOIN (
    SELECT calendar_month, sum(mrr) AS of_customers, sum(mrr) FILTER (customer_id IS NULL) AS of_nobody
    FROM customer_months
    GROUP BY ALL
) USING (calendar_month)
LEFT JOIN (SELECT calendar_month, sum(mrr) AS of_cohorts FROM cohort_activity GROUP BY ALL) USING (calendar_month)
