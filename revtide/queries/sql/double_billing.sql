SELECT
    subscription_id,
    order_date,
    currency,
    gross_amount,
    count(*) AS n_rows,
    count(DISTINCT order_id) AS n_order_ids,
    coalesce(sum(net_eur) - max(net_eur), 0) AS excess_eur
FROM net_orders
WHERE order_date IS NOT NULL AND gross_amount > 0
GROUP BY ALL
HAVING count(*) > 1
