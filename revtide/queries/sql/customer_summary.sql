SELECT
    customer_id,
    min(calendar_month) FILTER (mrr > 0) AS cohort_month,
    max(calendar_month) FILTER (mrr > 0) AS last_paying_month,
    CAST(count(*) FILTER (mrr > 0) AS INT) AS paying_months,
    sum(mrr) AS lifetime_revenue,
    max(mrr) AS peak_mrr,
    first(calendar_month ORDER BY mrr DESC NULLS LAST, month) AS peak_month,
    coalesce(sum(mrr) FILTER (calendar_month = '2026-06'), 0) AS current_mrr,
    rank() OVER (ORDER BY sum(mrr) DESC) AS revenue_rank
FROM customer_months SEMI JOIN cohort_assignment USING (customer_id)
GROUP BY customer_id
