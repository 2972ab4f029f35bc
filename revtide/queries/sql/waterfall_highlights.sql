SELECT
    metric,
    CAST(row_number() OVER (PARTITION BY metric ORDER BY direction * value DESC, calendar_month) AS INT) AS rank,
    calendar_month,
    value
FROM waterfall_series
JOIN (
    VALUES
        ('top_mrr', 'end_of_period_mrr', 1),
        ('top_customers', 'active_customers', 1),
        ('top_new', 'new_mrr', 1),
        ('top_lost', 'lost_mrr', -1),
        ('first_churn', 'lost_mrr', 0),
        ('first_expansion', 'expansion_mrr', 0)
) AS metrics (metric, series, direction) USING (series)
WHERE if(direction = 0, value <> 0, value IS NOT NULL)
QUALIFY rank <= if(direction = 0, 1, 3)
