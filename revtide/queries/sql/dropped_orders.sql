SELECT
    order_id,
    subscription_id,
    gross_amount,
    CASE
        WHEN (subscription_id IN (SELECT subscription_id FROM subscriptions)) IS NOT TRUE THEN 'orphan'
        WHEN gross_amount IS NULL THEN 'no_amount'
        WHEN NOT is_object THEN 'bad_metadata'
        WHEN (exchange_rate > 0) IS NOT TRUE THEN 'unusable_rate'
        WHEN (tax_rate <> -1) IS NOT TRUE THEN 'unusable_tax'
        WHEN subscription_id NOT IN (SELECT subscription_id FROM order_months) THEN 'no_month'
    END AS reason
FROM unpacked_orders
WHERE reason IS NOT NULL
