SELECT
    calendar_month,
    count(*) FILTER (cohort_month = calendar_month) AS first_time_customers,
    sum(if(cohort_month = calendar_month, new_mrr, 0)) AS first_time_mrr,
    count(*) FILTER (cohort_month < calendar_month) AS reactivated_customers,
    sum(if(cohort_month < calendar_month, new_mrr, 0)) AS reactivated_mrr,
    sum(if(customer_id IS NULL, new_mrr, 0)) AS no_customer_mrr
FROM customer_movements LEFT JOIN cohort_assignment USING (customer_id)
WHERE new_mrr > 0
GROUP BY calendar_month
