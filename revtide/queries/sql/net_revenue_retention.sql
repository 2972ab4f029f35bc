SELECT
    strftime(base.month + INTERVAL 1 YEAR, '%Y-%m') AS calendar_month,
    count(*) AS base_customers,
    sum(base.mrr) AS base_mrr,
    coalesce(sum(kept.mrr), 0) AS net_retained_mrr,
    sum(least(base.mrr, coalesce(kept.mrr, 0))) AS gross_retained_mrr,
    100 * net_retained_mrr / base_mrr AS net_retention_pct,
    100 * gross_retained_mrr / base_mrr AS gross_retention_pct
FROM paying_months AS base
LEFT JOIN paying_months AS kept ON kept.customer_id = base.customer_id AND kept.month = base.month + INTERVAL 1 YEAR
WHERE base.calendar_month <= '2025-06'
GROUP BY base.month
