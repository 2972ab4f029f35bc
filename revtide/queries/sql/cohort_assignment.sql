SELECT customer_id, calendar_month AS cohort_month
FROM customer_months
WHERE mrr > 0
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY month) = 1
