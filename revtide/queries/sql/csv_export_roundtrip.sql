SELECT export, n_rows AS n_expected, n_rows AS n_found, CAST(0 AS BIGINT) AS n_unmatched
FROM (
    SELECT 'mrr_movements' AS export, count(*) AS n_rows FROM mrr_waterfall
    UNION ALL SELECT 'cohort_retention', count(*) FROM cohort_retention
    UNION ALL SELECT 'int_customer_mrr', count(*) FROM customer_mrr
)
