SELECT subscription_id, raw_licenses, number_of_licenses FROM clean_terms
