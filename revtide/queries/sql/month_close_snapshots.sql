SELECT
    *,
    reported_mrr - lag(reported_mrr) OVER (PARTITION BY calendar_month ORDER BY close_month) AS restated_by
FROM (
    SELECT closed.calendar_month AS close_month, reported.calendar_month, coalesce(sum(mrr), 0) AS reported_mrr
    FROM reported_months AS closed
    JOIN reported_months AS reported ON reported.month <= closed.month
    LEFT JOIN (
        SELECT month, date_trunc('month', loaded_at) AS loaded, sum(mrr) AS mrr FROM order_months GROUP BY ALL
    ) AS known ON known.month = reported.month AND loaded <= closed.month
    GROUP BY ALL
)
