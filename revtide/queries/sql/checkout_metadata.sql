SELECT order_id, is_object, currency, exchange_rate, tax_rate FROM unpacked_orders
