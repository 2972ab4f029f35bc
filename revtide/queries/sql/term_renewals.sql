SELECT
    calendar_month,
    count(subscription_id) AS terms_due,
    count(*) FILTER (renewal_no + 1 < chain_terms) AS terms_renewed,
    100 * terms_renewed / nullif(terms_due, 0) AS renewal_pct
FROM reported_months
LEFT JOIN (
    SELECT subscription_id, renewal_no, chain_terms, first(end_month ORDER BY start_date, end_date) AS month
    FROM renewal_chains JOIN clean_terms USING (subscription_id, customer_id)
    WHERE start_date < end_date
    GROUP BY ALL
) USING (month)
GROUP BY calendar_month
