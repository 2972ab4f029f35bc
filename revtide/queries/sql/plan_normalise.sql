SELECT subscription_id, raw_plan_name, plan_name FROM clean_terms
