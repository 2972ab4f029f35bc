SELECT order_id, subscription_id, order_date, gross_amount, checkout_metadata, loaded_at
FROM (
    SELECT * FROM billing_orders
    UNION ALL BY NAME
    SELECT delivered.*, received_at AS loaded_at
    FROM order_files_ingest AS delivered JOIN order_files USING (file_name)
)
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY
        loaded_at DESC, file_name DESC NULLS LAST, record_no DESC, gross_amount DESC NULLS LAST,
        subscription_id DESC NULLS LAST, order_date DESC NULLS LAST, checkout_metadata DESC NULLS LAST
)
