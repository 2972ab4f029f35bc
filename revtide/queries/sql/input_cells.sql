-- Every cell of the three inputs as text, nulls included.
SELECT 'users' AS table_name, *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM users) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'subscriptions', *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM subscriptions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'billing_orders', *
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM billing_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
