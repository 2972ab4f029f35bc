SELECT
    subscription_id, customer_id, plan_name, number_of_licenses, start_date, end_date,
    (SELECT CAST(count(*) AS INT) FROM reported_months WHERE month >= start_month AND month < end_month)
        AS unbilled_months
FROM clean_terms ANTI JOIN billing_orders USING (subscription_id)
