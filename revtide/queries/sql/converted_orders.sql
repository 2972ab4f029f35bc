-- Orders of known subscriptions with their net amounts. DuckDB divides decimals as doubles, so amounts are taken
-- as whole cents and rates as millionths; a / b with halves away from zero is then (2|a| + |b|) // 2|b|, signed.
SELECT
    order_id,
    subscription_id,
    utc_day AS order_date,
    gross_amount,
    currency,
    exchange_rate,
    tax_rate,
    try_cast(CAST(local_cents AS DECIMAL(34, 0)) * 0.01 AS DECIMAL(18, 2)) AS net_local,
    try_cast(CAST(eur_cents AS DECIMAL(34, 0)) * 0.01 AS DECIMAL(18, 2)) AS net_eur,
    CASE WHEN net_eur IS NOT NULL
        THEN try_cast(CAST(sign(eur_cents) * ((abs(eur_cents) + 6) // 12) AS DECIMAL(34, 0)) * 0.01 AS DECIMAL(18, 2))
    END AS mrr,
    loaded_at
FROM (
    SELECT
        *,
        CAST(CAST(gross_amount AS DECIMAL(30, 2)) * 100 AS HUGEINT) AS cents,
        nullif(CAST(CAST(tax_rate AS DECIMAL(24, 6)) * 1000000 AS HUGEINT) + 1000000, 0) AS markup,
        CASE WHEN exchange_rate > 0 THEN CAST(CAST(exchange_rate AS DECIMAL(24, 6)) * 1000000 AS HUGEINT) END AS rate,
        sign(cents) * sign(markup) AS direction,
        direction * ((abs(cents) * 2000000 + abs(markup)) // (2 * abs(markup))) AS local_cents,
        direction * ((abs(cents) * 2000000000000 + abs(markup) * rate) // (2 * abs(markup) * rate)) AS eur_cents
    FROM unpacked_orders SEMI JOIN subscriptions USING (subscription_id)
)
LEFT JOIN utc_days ON written = order_date
