WITH price AS (
    SELECT
        subscription_id,
        plan_name,
        number_of_licenses,
        CAST(
            (CAST(200 * sum(mrr) AS HUGEINT) + number_of_licenses) // (2 * CAST(number_of_licenses AS HUGEINT))
            AS DECIMAL(28, 0)
        ) * 0.01 AS license_mrr
    FROM priced_subscriptions
    GROUP BY subscription_id, plan_name, number_of_licenses
    HAVING license_mrr > 0
)
SELECT price.*, plan_median, if(license_mrr > plan_median, 'high', 'low') AS side
FROM price
JOIN (
    SELECT plan_name, list(license_mrr ORDER BY license_mrr)[(count(*) + 1) // 2] AS plan_median FROM price GROUP BY ALL
) USING (plan_name)
WHERE greatest(license_mrr, plan_median) > 5 * least(license_mrr, plan_median)
