WITH entry AS (
    SELECT date_trunc('month', order_date) AS booked, sum(net_eur) AS billed, 0 AS recognised
    FROM net_orders
    WHERE net_eur IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT month, 0, coalesce(sum(mrr), 0) FROM all_order_months GROUP BY month
)
SELECT
    calendar_month,
    sum(if(booked < month, billed - recognised, 0)) AS opening_eur,
    sum(if(booked = month, billed, 0)) AS billed_eur,
    sum(if(booked = month, recognised, 0)) AS recognised_eur,
    opening_eur + billed_eur - recognised_eur AS closing_eur
FROM reported_months LEFT JOIN entry ON booked <= month
GROUP BY calendar_month
