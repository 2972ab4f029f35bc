SELECT
    calendar_month,
    count(*) AS paying_customers,
    sum(mrr) AS total_mrr,
    max(mrr) AS largest_mrr,
    sum(mrr) FILTER (100 * (place - 1) < n) AS top_1_pct_mrr,
    sum(mrr) FILTER (10 * (place - 1) < n) AS top_10_pct_mrr,
    min(place) FILTER (10 * so_far >= 8 * whole) AS customers_for_80_pct
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY month) AS n,
        sum(mrr) OVER (PARTITION BY month) AS whole,
        row_number() OVER by_size AS place,
        sum(mrr) OVER by_size AS so_far
    FROM paying_months
    WINDOW by_size AS (PARTITION BY month ORDER BY mrr DESC, customer_id)
)
GROUP BY ALL
