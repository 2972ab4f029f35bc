WITH RECURSIVE term AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id, start_date ORDER BY subscription_id) AS nth_start,
        row_number() OVER (PARTITION BY customer_id, end_date ORDER BY subscription_id) AS nth_end
    FROM (
        SELECT subscription_id, customer_id, start_date, end_date
        FROM clean_terms
        WHERE subscription_id IS NOT NULL AND customer_id IS NOT NULL AND start_date < end_date
        QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY start_date, end_date, customer_id) = 1
    )
),
link AS MATERIALIZED (
    SELECT term.subscription_id, term.customer_id, ended.subscription_id AS renews
    FROM term
    LEFT JOIN term AS ended
        ON ended.customer_id = term.customer_id AND ended.end_date = term.start_date AND ended.nth_end = term.nth_start
),
walk AS (
    SELECT subscription_id, customer_id, subscription_id AS chain_id, 0 AS renewal_no FROM link WHERE renews IS NULL
    UNION ALL
    SELECT link.subscription_id, link.customer_id, chain_id, renewal_no + 1
    FROM walk JOIN link ON link.renews = walk.subscription_id
)
SELECT *, CAST(count(*) OVER (PARTITION BY chain_id) AS INT) AS chain_terms FROM walk
