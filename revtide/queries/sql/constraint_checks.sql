WITH tested AS (
    SELECT
        table_name,
        column_name,
        is_key,
        count(cell) - count(DISTINCT cell) AS repeats,
        count(cells.column_name) - count(cell) AS missing
    FROM (
        VALUES
            ('users', 'user_id', true),
            ('subscriptions', 'subscription_id', true),
            ('subscriptions', 'customer_id', false),
            ('subscriptions', 'start_date', false),
            ('subscriptions', 'end_date', false),
            ('billing_orders', 'order_id', true),
            ('billing_orders', 'subscription_id', false),
            ('billing_orders', 'gross_amount', false)
    ) AS required (table_name, column_name, is_key)
    LEFT JOIN input_cells AS cells USING (table_name, column_name)
    GROUP BY ALL
)
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'unique' AS rule, table_name, column_name, repeats AS violations FROM tested WHERE is_key
    UNION ALL
    SELECT 'not_null', table_name, column_name, missing FROM tested
    UNION ALL
    SELECT 'references', 'billing_orders', 'subscription_id', count(subscription_id)
    FROM billing_orders ANTI JOIN subscriptions USING (subscription_id)
    UNION ALL
    SELECT 'references', 'subscriptions', 'customer_id', count(customer_id)
    FROM subscriptions ANTI JOIN users ON user_id = customer_id
)
