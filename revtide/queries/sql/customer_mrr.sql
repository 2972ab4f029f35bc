SELECT * EXCLUDE (month) FROM customer_months
