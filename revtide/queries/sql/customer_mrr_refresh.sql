-- Customer MRR worked out afresh, with the merged tables standing in for the raw ones.
WITH subscriptions AS (SELECT * FROM subscriptions_merge), billing_orders AS (SELECT * FROM orders_upsert)
SELECT * FROM ({{customer_mrr}})
