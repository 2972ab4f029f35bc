-- Every raw order with what its checkout JSON says.
SELECT
    * EXCLUDE (document, rate_text, tax_text, number),
    document IS NOT NULL AS is_object,
    json_extract_string(document, '$.currency') AS currency,
    tax_text IS NOT NULL AS has_tax,
    CASE WHEN regexp_full_match(rate_text, number) THEN try_cast(rate_text AS DECIMAL(14, 6)) END AS exchange_rate,
    CASE
        WHEN tax_text IS NULL THEN CAST(0 AS DECIMAL(14, 6))
        WHEN regexp_full_match(tax_text, number) THEN try_cast(tax_text AS DECIMAL(14, 6))
    END AS tax_rate
FROM (
    SELECT
        *,
        json_extract_string(document, '$.exchange_rate') AS rate_text,
        json_extract_string(document, '$.tax_percentage') AS tax_text,
        '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?' AS number
    FROM (
        SELECT
            *,
            CASE WHEN json_valid(checkout_metadata) AND regexp_matches(checkout_metadata, '^\s*[{]')
                THEN checkout_metadata
            END AS document
        FROM billing_orders
    )
)
