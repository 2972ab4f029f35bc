-- The estimate is rounded in whole cents, as in converted_orders.
WITH daily AS (
    SELECT
        upper(currency) AS currency,
        order_date AS rate_date,
        list(exchange_rate ORDER BY exchange_rate)[(count(*) + 1) // 2] AS repaired_rate
    FROM net_orders
    WHERE exchange_rate > 0 AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_id,
    order_date,
    currency,
    rate_date,
    repaired_rate,
    try_cast(
        CAST(
            sign(cents) * sign(divisor) * ((abs(cents) * 2000000000000 + abs(divisor)) // (2 * abs(divisor)))
            AS DECIMAL(34, 0)
        ) * 0.01 AS DECIMAL(18, 2)
    ) AS repaired_net_eur
FROM (
    SELECT
        order_id,
        order_date,
        upper(broken.currency) AS currency,
        rate_date,
        repaired_rate,
        CAST(CAST(gross_amount AS DECIMAL(30, 2)) * 100 AS HUGEINT) AS cents,
        nullif(CAST(CAST(tax_rate AS DECIMAL(24, 6)) * 1000000 AS HUGEINT) + 1000000, 0)
            * CAST(CAST(repaired_rate AS DECIMAL(24, 6)) * 1000000 AS HUGEINT) AS divisor
    FROM net_orders AS broken
    ASOF LEFT JOIN daily ON daily.currency = upper(broken.currency) AND order_date >= rate_date
    WHERE (exchange_rate > 0) IS NOT TRUE
)
