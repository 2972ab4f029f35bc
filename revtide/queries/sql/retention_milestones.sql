SELECT
    month_number,
    count(*) AS cohorts,
    avg(mrr_retention_pct) AS mean_pct,
    median(CAST(mrr_retention_pct AS DOUBLE)) AS median_pct,
    min(mrr_retention_pct) AS min_pct,
    max(mrr_retention_pct) AS max_pct
FROM cohort_retention
WHERE month_number IN (12, 24, 36)
GROUP BY ALL
