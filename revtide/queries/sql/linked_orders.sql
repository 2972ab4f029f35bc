SELECT * FROM billing_orders SEMI JOIN subscriptions USING (subscription_id)
