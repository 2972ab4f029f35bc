SELECT
    calendar_month,
    movement,
    CAST(row_number() OVER (PARTITION BY calendar_month, movement ORDER BY abs(amount) DESC, customer_id) AS INT)
        AS rank,
    customer_id,
    amount,
    100 * amount / sum(amount) OVER (PARTITION BY calendar_month, movement) AS share_pct
FROM (
    SELECT
        customer_id,
        calendar_month,
        unnest(['new', 'expansion', 'contraction', 'lost']) AS movement,
        unnest([new_mrr, expansion_mrr, contraction_mrr, least(lost_mrr, 0)]) AS amount
    FROM movements_dedup
)
WHERE customer_id IS NOT NULL AND amount <> 0
QUALIFY rank <= 10
