WITH seats AS (
    SELECT customer_id, month, sum(licenses) AS licenses
    FROM (
        SELECT customer_id, month, subscription_id, coalesce(max(number_of_licenses), 0) AS licenses
        FROM order_months
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    calendar_month,
    if(mrr_now > mrr_before, 'expansion', 'contraction') AS movement,
    ['fewer_licenses', 'same_licenses', 'more_licenses'][sign(later.licenses - earlier.licenses) + 2] AS driver,
    count(*) AS customers,
    sum(mrr_now - mrr_before) AS mrr_change,
    CAST(sum(later.licenses - earlier.licenses) AS BIGINT) AS license_change
FROM month_steps AS step
JOIN seats AS later USING (customer_id, month)
JOIN seats AS earlier ON earlier.customer_id = step.customer_id AND last_day(earlier.month) + 1 = step.month
WHERE mrr_before > 0 AND mrr_now > 0 AND mrr_before <> mrr_now
GROUP BY ALL
