SELECT
    calendar_month,
    count(*) FILTER (mrr_before > 0) AS opening_customers,
    coalesce(sum(mrr_before) FILTER (mrr_before > 0), 0) AS opening_mrr,
    count(lost_mrr) AS churned_customers,
    coalesce(-sum(lost_mrr), 0) AS churned_mrr,
    count(*) FILTER (mrr_now > 0) AS paying_customers,
    100 * churned_customers / nullif(opening_customers, 0) AS customer_churn_pct,
    100 * churned_mrr / nullif(opening_mrr, 0) AS mrr_churn_pct,
    avg(mrr_now) FILTER (mrr_now > 0) AS average_mrr
FROM reported_months
LEFT JOIN (SELECT * FROM month_steps WHERE customer_id IS NOT NULL) USING (calendar_month)
LEFT JOIN churn_events USING (customer_id, calendar_month)
GROUP BY calendar_month
