SELECT
    strftime(utc_day, '%Y-%m') AS signup_month,
    count(*) AS signups,
    count(subscriber.customer_id) AS subscribed,
    count(cohort_month) AS paying,
    100 * paying / signups AS conversion_pct,
    median(CAST(started - utc_day AS DOUBLE)) AS median_wait_days
FROM users
LEFT JOIN utc_days ON written = signup_date
LEFT JOIN cohort_assignment AS payer ON payer.customer_id = user_id
LEFT JOIN (SELECT customer_id, min(start_date) AS started FROM clean_terms GROUP BY ALL) AS subscriber
    ON subscriber.customer_id = user_id
GROUP BY signup_month
