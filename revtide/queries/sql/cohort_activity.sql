SELECT
    customer_id,
    cohort_month,
    calendar_month,
    CAST(date_diff('month', strptime(cohort_month, '%Y-%m'), month) AS INT) AS month_number,
    coalesce(mrr, 0) AS mrr
FROM customer_months JOIN cohort_assignment USING (customer_id)
WHERE month_number >= 0
