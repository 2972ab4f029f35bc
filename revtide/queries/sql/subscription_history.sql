SELECT
    change_id, subscription_id, customer_id, plan_name, number_of_licenses, start_date, end_date,
    changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to,
    lead(changed_at) OVER in_order IS NULL AS is_current
FROM (
    SELECT *
    FROM (
        SELECT DISTINCT
            *,
            CASE WHEN change_type <> 'delete'
                THEN row(customer_id, plan_name, number_of_licenses, start_date, end_date)
            END AS content
        FROM subscription_changes
    )
    QUALIFY change_type = 'delete'
        OR content IS DISTINCT FROM lag(content) OVER (PARTITION BY subscription_id ORDER BY changed_at, change_id)
)
WINDOW in_order AS (PARTITION BY subscription_id ORDER BY changed_at, change_id)
QUALIFY change_type <> 'delete'
