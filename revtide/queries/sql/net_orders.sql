SELECT * EXCLUDE (mrr, loaded_at) FROM converted_orders
