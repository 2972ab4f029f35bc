-- Every term and order once per month of the term, whether reported or not.
SELECT *, CAST(unnest(range(start_month, end_month, INTERVAL 1 MONTH)) AS DATE) AS month
FROM term_orders
WHERE start_month < end_month
