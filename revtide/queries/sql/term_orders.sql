-- Every term with each of its orders.
SELECT clean_terms.*, order_id, upper(currency) AS currency, net_eur, mrr, loaded_at
FROM clean_terms JOIN converted_orders USING (subscription_id)
