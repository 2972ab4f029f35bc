SELECT subscription_id, customer_id, plan_name, mrr, calendar_month FROM order_months
