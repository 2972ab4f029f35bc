SELECT
    strftime(order_date, '%Y-%m') AS order_month,
    upper(currency) AS currency,
    count(*) AS n_orders,
    count(*) - count(net_eur) AS n_unconverted,
    coalesce(sum(gross_amount), 0) AS gross_local,
    coalesce(sum(CAST(gross_amount AS DECIMAL(28, 2)) - net_local), 0) AS tax_local,
    coalesce(sum(net_local), 0) AS net_local,
    coalesce(sum(net_eur), 0) AS net_eur,
    coalesce(sum(net_eur) FILTER (net_eur < 0), 0) AS refunds_eur
FROM net_orders
GROUP BY ALL
