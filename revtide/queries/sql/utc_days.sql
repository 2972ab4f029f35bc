-- Every date text of the raw tables with the UTC day that it means; null where it is not ISO text.
SELECT
    written,
    CASE WHEN parts.ymd <> '' AND NOT starts_with(parts.ymd, '0000') THEN
        CAST(
            try_cast(parts.ymd AS DATE) + to_minutes(
                coalesce(60 * try_cast(parts.hh AS INT) + try_cast(parts.mm AS INT), 0)
                - coalesce(60 * try_cast(parts.sign || parts.zone_hh AS INT), 0)
                - coalesce(try_cast(parts.sign || parts.zone_mm AS INT), 0)
            ) AS DATE
        )
    END AS utc_day
FROM (
    SELECT
        written,
        regexp_extract(
            written,
            '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::[0-5]\d(?:\.\d+)?)?'
                || '(?:Z|([+-])(\d\d)(?::?(\d\d))?)?)?$',
            ['ymd', 'hh', 'mm', 'sign', 'zone_hh', 'zone_mm']
        ) AS parts
    FROM (
        SELECT order_date AS written FROM billing_orders
        UNION SELECT signup_date FROM users
        UNION SELECT unnest([start_date, end_date]) FROM subscriptions
    )
)
