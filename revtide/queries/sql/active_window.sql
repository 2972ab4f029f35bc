SELECT subscription_id, start_date, end_date, first_mrr_month, last_mrr_month FROM clean_terms
