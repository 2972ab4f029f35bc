SELECT cohort_month, sum(mrr) AS cohort_mrr_month0, count(*) AS cohort_size
FROM cohort_activity
WHERE calendar_month = cohort_month
GROUP BY ALL
