-- Each customer month beside the month before it; either may be missing. The null customer matches nothing.
SELECT
    coalesce(later.customer_id, earlier.customer_id) AS customer_id,
    coalesce(later.month, earlier.next_month) AS month,
    strftime(coalesce(later.month, earlier.next_month), '%Y-%m') AS calendar_month,
    later.month IS NOT NULL AS is_covered,
    earlier.mrr AS mrr_before,
    later.mrr AS mrr_now,
    earlier.plans AS plans_before,
    later.plans AS plans_now
FROM customer_months AS later
FULL JOIN (
    SELECT *, last_day(month) + 1 AS next_month FROM customer_months WHERE calendar_month < '2026-06'
) AS earlier ON earlier.customer_id = later.customer_id AND earlier.next_month = later.month
