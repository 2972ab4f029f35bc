SELECT
    term_months,
    count(*) AS n_pairs,
    coalesce(sum(net_eur), 0) AS billed_eur,
    coalesce(sum(mrr) * term_months, 0) AS attributed_eur,
    coalesce(sum(mrr) * greatest(term_months - 12, 0), 0) AS past_month_12_eur
FROM (
    SELECT *, CAST(if(end_month < start_month, 0, date_diff('month', start_month, end_month)) AS INT) AS term_months
    FROM term_orders
)
GROUP BY term_months
