-- Every term and order once per reported month of the term.
SELECT * FROM all_order_months JOIN reported_months USING (month)
