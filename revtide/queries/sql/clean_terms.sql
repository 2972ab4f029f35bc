-- Every subscriptions row, cleaned. A term covers the months from start_month up to, excluding, end_month.
SELECT
    subscription_id,
    customer_id,
    upper(trim(raw.plan_name, ' ')[:1]) || lower(trim(raw.plan_name, ' ')[2:]) AS plan_name,
    CASE WHEN raw.number_of_licenses IS NOT NULL THEN greatest(raw.number_of_licenses, 1) END AS number_of_licenses,
    opening.utc_day AS start_date,
    closing.utc_day AS end_date,
    CAST(date_trunc('month', opening.utc_day) AS DATE) AS start_month,
    CAST(date_trunc('month', closing.utc_day) AS DATE) AS end_month,
    strftime(start_month, '%Y-%m') AS first_mrr_month,
    strftime(end_month - 1, '%Y-%m') AS last_mrr_month,
    raw.plan_name AS raw_plan_name,
    raw.number_of_licenses AS raw_licenses,
    raw.start_date IS NOT NULL AND opening.utc_day IS NULL
        OR raw.end_date IS NOT NULL AND closing.utc_day IS NULL AS has_unreadable_date
FROM subscriptions AS raw
LEFT JOIN utc_days AS opening ON opening.written = raw.start_date
LEFT JOIN utc_days AS closing ON closing.written = raw.end_date
