SELECT
    coalesce(country, 'Unknown') AS country,
    calendar_month,
    sum(mrr) AS mrr,
    count(customer_id) FILTER (mrr > 0) AS paying_customers
FROM customer_months LEFT JOIN country_normalise ON user_id = customer_id
GROUP BY ALL
