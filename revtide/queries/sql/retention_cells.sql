-- Cohort retention as a whole and split by entry plans. The percentage is rounded in whole tenths.
SELECT
    *,
    first(retained_mrr) OVER since_joining AS cohort_mrr_month0,
    first(retained_customers) OVER since_joining AS cohort_size,
    CAST(100 * first(retained_mrr) OVER since_joining AS HUGEINT) AS base_cents,
    sign(retained_mrr) * ((CAST(200000 * abs(retained_mrr) AS HUGEINT) + base_cents) // (2 * base_cents)) AS tenths,
    try_cast(CAST(tenths AS DECIMAL(30, 0)) * 0.1 AS DECIMAL(18, 1)) AS mrr_retention_pct
FROM (
    SELECT
        grouping(joined.plans) = 0 AS is_split,
        cohort_month,
        joined.plans AS entry_plans,
        month_number,
        count(*) AS retained_customers,
        sum(member.mrr) AS retained_mrr
    FROM cohort_activity AS member
    JOIN customer_months AS joined ON joined.customer_id = member.customer_id AND joined.calendar_month = cohort_month
    GROUP BY cohort_month, month_number, ROLLUP (joined.plans)
)
WINDOW since_joining AS (PARTITION BY is_split, cohort_month, entry_plans ORDER BY month_number)
