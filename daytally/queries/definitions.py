"""DuckDB common table expressions shared by the reference SQL queries."""

from string import ascii_lowercase, ascii_uppercase

_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_PADDING = r"[ \t\n\v\f\r]*"
_FIELD = r'(?:"[^"]*")*[^,\r\n]*'

FEED_CTE = f"""
WITH RECURSIVE customers AS (
    SELECT * REPLACE (coalesce(customer_reference, '') AS customer_reference) FROM daily_customers
), orders AS (
    SELECT * REPLACE (coalesce(customer_reference, '') AS customer_reference,
                      coalesce(order_reference, '') AS order_reference)
    FROM daily_orders
), items AS (
    SELECT * REPLACE (coalesce(order_reference, '') AS order_reference),
        regexp_extract(total_price, '^{_PADDING}({_NUMBER})', 1) AS prefix,
        CASE WHEN abs(TRY_CAST(prefix AS DOUBLE)) < 1e15 THEN TRY_CAST(prefix AS DECIMAL(18, 2)) END AS prefix_amount,
        CASE WHEN regexp_full_match(total_price, '{_PADDING}{_NUMBER}{_PADDING}') THEN prefix_amount END AS amount,
        coalesce(TRY_CAST(prefix AS DOUBLE) < 0, false) AS is_negative,
        CASE WHEN regexp_full_match(quantity, '[0-9]{{1,9}}') THEN nullif(TRY_CAST(quantity AS INT), 0) END AS units
    FROM daily_items
), days AS (
    SELECT batch_date FROM customers UNION SELECT batch_date FROM orders UNION SELECT batch_date FROM items
), listed_orders AS (
    SELECT * FROM orders SEMI JOIN customers USING (batch_date, customer_reference)
), first_orders AS (
    SELECT * FROM orders QUALIFY row_id = min(row_id) OVER (PARTITION BY batch_date, order_reference)
), credited_items AS (
    SELECT i.*, o.customer_reference AS buyer, coalesce(buyer, 'undefined') AS customer_reference
    FROM items i LEFT JOIN first_orders o USING (batch_date, order_reference)
), all_orders_summary AS (
    SELECT batch_date, customer_reference, count(DISTINCT o.row_id) AS order_count,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_price, count(i.row_id) - count(amount) AS invalid_prices
    FROM listed_orders o LEFT JOIN items i USING (batch_date, order_reference)
    GROUP BY ALL
), matched_summary AS (
    SELECT batch_date, customer_reference, count(DISTINCT nullif(order_reference, '')) AS order_count,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_price
    FROM orders JOIN items USING (batch_date, order_reference) JOIN customers USING (batch_date, customer_reference)
    WHERE customer_reference <> ''
    GROUP BY ALL
), item_driven_summary AS (
    SELECT batch_date, customer_reference, count(DISTINCT order_reference) AS order_count,
        coalesce(sum(prefix_amount), 0)::DECIMAL(28, 2) AS total_price
    FROM credited_items
    GROUP BY ALL
), referential_errors AS (
    SELECT 'unknown_customer' AS rule, row_id, batch_date, customer_reference, order_reference,
        'Customer reference not found in customers.' AS message
    FROM orders ANTI JOIN customers USING (batch_date, customer_reference)
    UNION ALL
    SELECT 'unknown_order', row_id, batch_date, NULL, order_reference, 'Order reference not found in orders.'
    FROM items ANTI JOIN orders USING (batch_date, order_reference)
), item_driven_errors AS (
    SELECT 'negative_price' AS rule, row_id, batch_date, NULL::VARCHAR AS customer_reference, order_reference,
        'Total price should not be negative.' AS message
    FROM items WHERE is_negative
    UNION ALL
    SELECT 'undefined_customer', row_id, batch_date, NULL, order_reference, 'Customer reference is undefined.'
    FROM credited_items WHERE coalesce(buyer, '') = ''
), all_errors AS (
    FROM referential_errors UNION ALL FROM item_driven_errors
), all_orders_messages AS (
    SELECT * FROM (
        SELECT 'customer_message' AS type, * EXCLUDE (invalid_prices) FROM all_orders_summary
        UNION ALL BY NAME
        SELECT 'error_message' AS type, * EXCLUDE (rule, row_id) FROM referential_errors
    ) WHERE batch_date NOT IN (SELECT batch_date FROM all_orders_summary WHERE invalid_prices > 0)
), matched_messages AS (
    SELECT * FROM (
        SELECT 'customer_message' AS type, * FROM matched_summary
        UNION ALL BY NAME
        SELECT 'error_message' AS type, * EXCLUDE (rule, row_id) FROM referential_errors
    ) WHERE batch_date NOT IN (SELECT batch_date FROM items WHERE amount IS NULL AND total_price <> '')
), item_driven_messages AS (
    SELECT 'customer_message' AS type, * FROM item_driven_summary
    UNION ALL BY NAME
    SELECT 'error_message' AS type, * EXCLUDE (rule, row_id) FROM item_driven_errors
), order_book AS (
    SELECT order_reference, customer_reference, order_status, batch_date AS last_date,
        count(line.id) AS line_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_price
    FROM (
        SELECT * FROM orders WHERE order_reference <> ''
        QUALIFY row_number() OVER (PARTITION BY order_reference ORDER BY batch_date DESC, row_id DESC) = 1
    ) LEFT JOIN (
        SELECT DISTINCT order_reference, coalesce(id, '') AS id, coalesce(item_name, ''), coalesce(quantity, ''),
            coalesce(total_price, ''), amount
        FROM items
    ) line USING (order_reference)
    GROUP BY ALL
), expected_files AS (
    SELECT batch_date, entity_no, entity || strftime(batch_date, '_%d%m%Y.csv') AS file_name,
        file_name IN (SELECT object_key FROM arrival_notices) AS announced
    FROM days, (VALUES (1, 'customers'), (2, 'orders'), (3, 'items')) entities(entity_no, entity)
)"""

UPLOADS_CTE = rf"""
WITH uploads AS (
    SELECT *,
        CASE WHEN regexp_full_match(object_key, '(customers|orders|items)_[0-9]{{8}}\.csv')
            THEN try_strptime(object_key[-12:-5], '%d%m%Y')::DATE END AS batch_date,
        CASE WHEN batch_date IS NOT NULL THEN split_part(object_key, '_', 1) END AS entity,
        regexp_replace(try(decode(file_bytes)), '^\x{{FEFF}}', '') AS text,
        lag(upload_id) OVER history AS previous_upload_id,
        lead(upload_id) OVER history IS NULL AS is_latest
    FROM bucket_uploads
    WINDOW history AS (PARTITION BY bucket_name, object_key ORDER BY uploaded_at, upload_id)
), records AS (
    SELECT upload_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS record
    FROM (
        SELECT upload_id, [line FOR line IN regexp_extract_all(text, '{_FIELD}(?:,{_FIELD})*') IF line <> ''] AS lines
        FROM uploads
    )
), fields AS (
    SELECT upload_id, record_no, place, if(field[1] = '"', replace(field[2:-2], '""', '"'), field) AS value
    FROM (
        SELECT upload_id, record_no, generate_subscripts(raw, 1) AS place, unnest(raw) AS field
        FROM (SELECT *, regexp_extract_all(record || ',', '({_FIELD}),', 1) AS raw FROM records)
    )
), headers AS (
    SELECT upload_id, value AS column_name, max(place) AS place FROM fields WHERE record_no = 0 GROUP BY ALL
), cells AS (
    SELECT upload_id, record_no, column_name, value
    FROM records JOIN headers USING (upload_id) LEFT JOIN fields USING (upload_id, record_no, place)
    WHERE record_no > 0
), batch_records AS (
    SELECT bucket_name, object_key, batch_date, entity, is_latest, previous_upload_id IS NULL AS is_first, named.*,
        regexp_extract(total_price, '^{_PADDING}({_NUMBER}){_PADDING}$', 1) AS number,
        CASE WHEN abs(TRY_CAST(number AS DOUBLE)) < 1e15 THEN TRY_CAST(number AS DECIMAL(18, 2)) END AS amount
    FROM uploads JOIN (
        SELECT upload_id, record_no,
            coalesce(max(value) FILTER (column_name = 'customer_reference'), '') AS customer_reference,
            coalesce(max(value) FILTER (column_name = 'order_reference'), '') AS order_reference,
            coalesce(max(value) FILTER (column_name = 'total_price'), '') AS total_price
        FROM cells GROUP BY ALL
    ) named USING (upload_id)
    WHERE entity IS NOT NULL
), file_checks AS (
    SELECT bucket_name, batch_date, entity, entity || strftime(batch_date, '_%d%m%Y.csv') AS file_name, upload_id,
        nullif(array_to_string([name FOR name IN required IF NOT list_contains(header, name)], ','), '')
            AS missing_columns,
        CASE WHEN upload_id IS NULL THEN 'missing' WHEN text IS NULL THEN 'undecodable' WHEN header IS NULL THEN 'empty'
            WHEN missing_columns IS NOT NULL THEN 'missing_columns' ELSE 'ok' END AS status
    FROM (SELECT DISTINCT bucket_name, batch_date FROM uploads WHERE entity IS NOT NULL)
    JOIN (VALUES ('customers', ['customer_reference']), ('orders', ['customer_reference', 'order_reference']),
                 ('items', ['order_reference', 'total_price'])) entities(entity, required) ON true
    LEFT JOIN (FROM uploads WHERE is_latest) USING (bucket_name, batch_date, entity)
    LEFT JOIN (SELECT upload_id, list(column_name) AS header FROM headers GROUP BY ALL) USING (upload_id)
), usable_records AS (
    SELECT * FROM (FROM batch_records WHERE is_latest)
    ANTI JOIN (FROM file_checks WHERE status <> 'ok') USING (bucket_name, batch_date)
)"""

QUEUE_CTE = """
WITH bodies AS (
    SELECT DISTINCT message_id, sent_at, TRY_CAST(body AS JSON) AS outermost FROM queue_messages
), unwrapped AS (
    SELECT *, coalesce(json_type(outermost, '$.MessageBody') = 'VARCHAR', false) AS enveloped,
        if(enveloped, TRY_CAST(outermost ->> '$.MessageBody' AS JSON), outermost) AS record
    FROM bodies
), candidates AS (
    SELECT *,
        [v FOR v IN json_extract(record, ['$.orders', '$.order_count', '$.number_of_orders', '$.order_reference'])
            IF json_type(v) <> 'NULL'][1] AS given_count,
        [v FOR v IN json_extract(record, ['$.total_price', '$.total_amount_spent'])
            IF json_type(v) <> 'NULL'][1] AS given_total,
        [if(json_type(v) = 'VARCHAR', v ->> '$', NULL) FOR v IN
            json_extract(record, ['$.customer_reference', '$.order_reference', '$.message', '$.error_message'])]
            AS texts
    FROM unwrapped
), received AS (
    SELECT message_id, sent_at, enveloped,
        if(enveloped AND json_type(outermost, '$.Id') = 'VARCHAR', outermost ->> '$.Id', NULL) AS envelope_id,
        texts[1] AS customer_reference, texts[2] AS order_reference, coalesce(texts[3], texts[4]) AS message,
        if(json_type(given_count) IN ('BIGINT', 'UBIGINT'), TRY_CAST(given_count AS BIGINT), NULL) AS order_count,
        if(json_type(given_total) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(given_total AS DOUBLE), NULL)
            AS total_price,
        customer_reference IS NOT NULL AND order_count IS NOT NULL AND total_price IS NOT NULL AS is_summary
    FROM candidates
)"""


def normalize_status_sql(column: str) -> str:
    """Build a SQL expression that trims spaces from a status and lowercases ASCII letters only."""
    return f"translate(trim(coalesce({column}, ''), ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


def merge_with_suffixes(left: str, right: str) -> str:
    """Build a SQL expression that concatenates two name/value lists, suffixing overlapping names with _x and _y."""
    return " || ".join(
        f"[{{name: f.name || if(f.name IN [g.name FOR g IN {other_fields}], '{suffix}', ''), value: f.value}} FOR f IN {fields}]"
        for fields, other_fields, suffix in ((left, right, "_x"), (right, left, "_y"))
    )
