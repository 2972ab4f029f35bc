WITH term AS (
    SELECT DISTINCT subscription_id, customer_id, start_date, end_date
    FROM clean_terms
    WHERE subscription_id IS NOT NULL AND start_date < end_date
)
SELECT term.*, count(*) - 1 AS overlapping_terms
FROM term
JOIN term AS other
    ON other.customer_id = term.customer_id AND other.start_date < term.end_date AND term.start_date < other.end_date
GROUP BY ALL
HAVING count(*) > 1
