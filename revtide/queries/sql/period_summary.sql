SELECT
    period,
    CAST(count(*) AS INT) AS months,
    first(start_of_period_mrr ORDER BY calendar_month) AS opening_mrr,
    sum(COLUMNS(['new_mrr', 'expansion_mrr', 'contraction_mrr', 'lost_mrr'])),
    last(end_of_period_mrr ORDER BY calendar_month) AS closing_mrr,
    100 * ((closing_mrr - opening_mrr) / nullif(opening_mrr, 0)) AS change_pct,
    avg(net_new_mrr) AS mean_net_new
FROM mrr_waterfall
JOIN (
    VALUES
        ('phase_1', '2023-01', '2023-12'),
        ('phase_2', '2024-01', '2024-07'),
        ('phase_3', '2024-08', '2025-12'),
        ('phase_4', '2026-01', '2026-06'),
        ('2023', '2023-01', '2023-12'),
        ('2024', '2024-01', '2024-12'),
        ('2025', '2025-01', '2025-12'),
        ('2026', '2026-01', '2026-12')
) AS periods (period, since, until) ON calendar_month BETWEEN since AND until
GROUP BY period
