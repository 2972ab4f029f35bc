-- The months in which a known customer has positive MRR.
SELECT * FROM customer_months WHERE customer_id IS NOT NULL AND mrr > 0
