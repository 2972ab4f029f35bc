-- The waterfall as a whole, per country and per cohort, told apart by split.
SELECT
    CASE WHEN grouping(country) = 0 THEN 'country' WHEN grouping(cohort_month) = 0 THEN 'cohort' END AS split,
    country,
    cohort_month,
    calendar_month,
    sum(mrr_start) AS start_of_period_mrr,
    sum(COLUMNS(['new_mrr', 'expansion_mrr', 'contraction_mrr', 'lost_mrr'])),
    sum(mrr_end) AS end_of_period_mrr,
    sum(new_mrr + expansion_mrr + contraction_mrr + lost_mrr) AS net_new_mrr,
    count(customer_id) AS active_customers
FROM (
    SELECT moved.*, coalesce(country, 'Unknown') AS country, cohort_month
    FROM movements_dedup AS moved
    LEFT JOIN country_normalise ON user_id = moved.customer_id
    LEFT JOIN cohort_assignment USING (customer_id)
    WHERE greatest(mrr_start, mrr_end) > 0
)
GROUP BY calendar_month, GROUPING SETS ((), (country), (cohort_month))
