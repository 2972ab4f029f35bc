-- Within a spell, a month less the number of paying months up to it stays the same.
SELECT
    customer_id,
    CAST(row_number() OVER in_time AS INT) AS spell_no,
    min(calendar_month) AS first_month,
    max(calendar_month) AS last_month,
    CAST(count(*) AS INT) AS months,
    sum(mrr) AS revenue,
    CAST(date_diff('month', lag(max(month)) OVER in_time, min(month)) - 1 AS INT) AS gap_months,
    max(calendar_month) = '2026-06' AS is_open
FROM (
    SELECT *, month - to_months(CAST(row_number() OVER (PARTITION BY customer_id ORDER BY month) AS INT)) AS spell
    FROM paying_months
)
GROUP BY customer_id, spell
WINDOW in_time AS (PARTITION BY customer_id ORDER BY spell)
