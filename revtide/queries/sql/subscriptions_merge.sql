SELECT * FROM subscriptions ANTI JOIN subscription_changes USING (subscription_id)
UNION ALL
SELECT subscription_id, customer_id, plan_name, number_of_licenses, start_date, end_date
FROM subscription_changes
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
