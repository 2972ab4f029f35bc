WITH record AS (
    SELECT
        file_name,
        record_no,
        regexp_full_match(raw_fields[-1], '"([^"]|"")*') AS is_unclosed,
        [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) FOR field IN raw_fields
        ] AS fields
    FROM (
        SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1) AS raw_fields
        FROM (
            SELECT file_name, unnest(lines) AS line, CAST(generate_subscripts(lines, 1) - 1 AS INT) AS record_no
            FROM (
                SELECT
                    file_name,
                    [
                        line FOR line IN regexp_extract_all(
                            ltrim(csv_text, chr(65279)),
                            '(?:"(?:[^"]|"")*"?|[^,\r\n]*)(?:,(?:"(?:[^"]|"")*"?|[^,\r\n]*))*'
                        ) IF line <> ''
                    ] AS lines
                FROM order_files
            )
        )
    )
),
judged AS (
    SELECT
        file_name,
        record.record_no,
        [
            list_position(header.fields, name)
            FOR name IN ['order_id', 'subscription_id', 'order_date', 'gross_amount', 'checkout_metadata']
        ] AS positions,
        [nullif(record.fields[place], '') FOR place IN positions] AS cells,
        CASE
            WHEN list_count(positions) < 5 THEN 'bad_header'
            WHEN record.is_unclosed OR len(record.fields) <> len(header.fields) THEN 'bad_record'
            WHEN NOT regexp_full_match(cells[4], '-?[0-9]{1,16}([.][0-9]{1,2})?') THEN 'bad_amount'
            ELSE 'ok'
        END AS status
    FROM record JOIN record AS header USING (file_name)
    WHERE header.record_no = 0 AND record.record_no > 0
)
SELECT
    file_name,
    record_no,
    status,
    accepted[1] AS order_id,
    accepted[2] AS subscription_id,
    accepted[3] AS order_date,
    CAST(accepted[4] AS DECIMAL(18, 2)) AS gross_amount,
    accepted[5] AS checkout_metadata
FROM (SELECT *, if(status = 'ok', cells, NULL) AS accepted FROM judged)
