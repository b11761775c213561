"""Data quality checks for the feed and root-cause analysis of referential integrity errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daytally.queries.definitions import FEED_CTE, normalize_status_sql
from daytally.reports import history, quality, references
from daytally.sources.tables import FeedTables, read_feed


def error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each rule's daily error rate and its rate over the previous seven days."""
    return quality.error_rates(read_feed(spark, folder))


ERROR_RATES_SQL = f"""{FEED_CTE}, daily AS (
    SELECT batch_date, rule,
        if(rule = 'unknown_customer', (SELECT count(*) FROM orders o WHERE o.batch_date = d.batch_date),
            (SELECT count(*) FROM items i WHERE i.batch_date = d.batch_date)) AS rows_checked,
        (SELECT count(*) FROM all_errors e WHERE e.batch_date = d.batch_date AND e.rule = r.rule) AS error_count
    FROM days d, (VALUES ('unknown_customer'), ('unknown_order'), ('negative_price'), ('undefined_customer')) r(rule)
)
SELECT *, error_count / nullif(rows_checked, 0) AS error_rate,
    (SELECT sum(p.error_count) / nullif(sum(p.rows_checked), 0) FROM daily p
     WHERE p.rule = d.rule AND d.batch_date - p.batch_date BETWEEN 1 AND 7) AS prior_rate
FROM daily d
"""


def error_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of up to 20 referential errors per day and rule for manual review."""
    return quality.sample_errors_for_audit(read_feed(spark, folder))


ERROR_AUDIT_SAMPLE_SQL = f"""{FEED_CTE}
SELECT * EXCLUDE (message), count(*) OVER (PARTITION BY batch_date, rule) AS population,
    row_number() OVER (PARTITION BY batch_date, rule ORDER BY sha256(row_id::VARCHAR))::INT AS draw_no
FROM referential_errors QUALIFY draw_no <= 20
"""


def silent_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders without items and customers without orders, which no validation rule reports."""
    return quality.silent_gaps(read_feed(spark, folder))


SILENT_GAPS_SQL = f"""{FEED_CTE}
SELECT 'order_without_items' AS gap, row_id, batch_date, customer_reference, order_reference
FROM orders ANTI JOIN items USING (batch_date, order_reference)
UNION ALL
SELECT 'customer_without_orders', row_id, batch_date, customer_reference, NULL
FROM customers ANTI JOIN orders USING (batch_date, customer_reference)
"""


def duplicate_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate customer and order references per day, distinguishing exact duplicates from conflicts."""
    return quality.duplicate_references(read_feed(spark, folder))


DUPLICATE_REFERENCES_SQL = f"""{FEED_CTE}
SELECT entity, batch_date, reference, count(*) AS row_count,
    count(DISTINCT [coalesce(field, '') FOR field IN fields]) AS variants,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM (
    SELECT 'customers' AS entity, batch_date, customer_reference AS reference, row_id,
        [id, first_name, last_name, status] AS fields FROM customers
    UNION ALL
    SELECT 'orders', batch_date, order_reference, row_id, [id, customer_reference, order_status, order_timestamp]
    FROM orders
)
GROUP BY entity, batch_date, reference HAVING count(*) > 1
"""


def repeated_item_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate line items and the amount by which they overstate spend."""
    return quality.find_duplicate_line_items(read_feed(spark, folder).items)


REPEATED_ITEM_ROWS_SQL = f"""{FEED_CTE}
SELECT first(row_id ORDER BY batch_date, row_id) AS first_row_id, min(batch_date) AS first_date, order_reference,
    count(*) AS copies, count(DISTINCT batch_date) AS day_count,
    coalesce(sum(amount) - min(amount), 0)::DECIMAL(28, 2) AS surplus_total
FROM items
GROUP BY coalesce(id, ''), order_reference, coalesce(item_name, ''), coalesce(quantity, ''), coalesce(total_price, '')
HAVING count(*) > 1
"""


def order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders re-sent on a later day and report whether their customer or status changed."""
    return history.order_changes(read_feed(spark, folder).orders)


ORDER_CHANGES_SQL = f"""{FEED_CTE}, daily AS (
    SELECT order_reference, batch_date, customer_reference, {normalize_status_sql("order_status")} AS status
    FROM orders WHERE order_reference <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY order_reference, batch_date)
)
SELECT now.order_reference, now.batch_date, past.batch_date AS previous_date, past.customer_reference AS old_customer,
    now.customer_reference AS new_customer, past.status AS old_status, now.status AS new_status,
    CASE WHEN old_customer <> new_customer THEN 'rebooked' WHEN old_status <> new_status THEN 'status'
        ELSE 'none' END AS change_kind
FROM daily now ASOF JOIN daily past ON now.order_reference = past.order_reference AND now.batch_date > past.batch_date
"""


def order_export_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Measure daily export lag by comparing order timestamps with the batch date."""
    return quality.compute_export_lag(read_feed(spark, folder).orders)


ORDER_EXPORT_LAG_SQL = """
SELECT batch_date, count(*) AS order_rows, count(*) FILTER (placed = batch_date) AS same_day,
    count(*) FILTER (placed < batch_date) AS exported_late, count(*) FILTER (placed > batch_date) AS dated_ahead,
    count(*) - count(placed) AS undated, (batch_date - min(placed))::INT AS max_days_late
FROM (
    SELECT batch_date, CASE
        WHEN order_timestamp SIMILAR TO '[1-9][0-9]{9}' THEN epoch_ms(order_timestamp::BIGINT * 1000)::DATE
        WHEN order_timestamp SIMILAR TO '[1-9][0-9]{12}' THEN epoch_ms(order_timestamp::BIGINT)::DATE
        WHEN order_timestamp SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9:.]+Z?)?'
            THEN TRY_CAST(order_timestamp[:10] AS DATE) END AS placed
    FROM daily_orders
)
GROUP BY batch_date
"""


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of each daily file to help detect data drift or broken exports."""
    return quality.profile_columns(FeedTables(spark, folder).frames)


FEED_PROFILE_SQL = r"""
SELECT entity, batch_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count,
    count(*) FILTER (regexp_matches(value, '^[ \t]|[ \t]$')) AS padded_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length
FROM (
    SELECT 'customers' AS entity, * FROM daily_customers
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_date))))
    UNION ALL SELECT 'orders', * FROM daily_orders
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_date))))
    UNION ALL SELECT 'items', * FROM daily_items
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_date))))
)
GROUP BY ALL
"""


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find line items whose unit price is more than ten times, or less than a tenth of, the item's median."""
    return quality.price_outliers(read_feed(spark, folder).items)


PRICE_OUTLIERS_SQL = f"""{FEED_CTE}, priced AS (
    SELECT row_id, batch_date, item_name,
        (((amount::DECIMAL(28, 2) * 200)::HUGEINT + units) // (2 * units::BIGINT) * 0.01)::DECIMAL(18, 2) AS unit_price
    FROM items WHERE item_name <> '' AND units > 0 AND amount > 0
), medians AS (
    SELECT item_name, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_unit_price FROM priced GROUP BY ALL
)
SELECT *, CASE WHEN unit_price > 10 * median_unit_price::DECIMAL(28, 2) THEN 'high'
    WHEN 10 * unit_price::DECIMAL(28, 2) < median_unit_price THEN 'low' END AS direction
FROM priced JOIN medians USING (item_name) WHERE direction IS NOT NULL
"""


def orphan_items_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """Match items with no same-day order to the same order reference on the nearest other day."""
    return references.resolve_orphan_items(read_feed(spark, folder))


ORPHAN_ITEMS_RESOLVED_SQL = f"""{FEED_CTE}, orphans AS (
    SELECT batch_date, order_reference, count(*) AS item_rows FROM referential_errors
    WHERE rule = 'unknown_order' AND order_reference <> '' GROUP BY ALL
)
SELECT i.*, o.row_id AS order_row_id, o.batch_date AS order_date, (o.batch_date - i.batch_date)::INT AS days_apart,
    customer_reference
FROM orphans i LEFT JOIN orders o USING (order_reference)
WINDOW nearest AS (PARTITION BY i.batch_date, order_reference ORDER BY abs(o.batch_date - i.batch_date), o.batch_date,
    o.row_id)
QUALIFY row_number() OVER nearest = 1
"""


def unknown_customers_resolved(spark: SparkSession, folder: str) -> DataFrame:
    """Classify orders with unknown customers by whether the customer appears earlier, later or never."""
    return references.resolve_unknown_customers(read_feed(spark, folder))


UNKNOWN_CUSTOMERS_RESOLVED_SQL = f"""{FEED_CTE}
SELECT o.row_id, o.batch_date, customer_reference, order_reference,
    max(c.batch_date) FILTER (c.batch_date < o.batch_date) AS listed_before,
    min(c.batch_date) FILTER (c.batch_date > o.batch_date) AS listed_after,
    last(status ORDER BY c.batch_date, c.row_id) FILTER (c.batch_date < o.batch_date) AS last_status,
    CASE WHEN listed_before IS NOT NULL THEN 'known_before' WHEN listed_after IS NOT NULL THEN 'listed_later'
        ELSE 'never_listed' END AS verdict
FROM referential_errors o LEFT JOIN customers c USING (customer_reference)
WHERE customer_reference <> ''
GROUP BY o.row_id, o.batch_date, customer_reference, order_reference
"""


def reference_repair_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match unknown customer references against known customers to find likely typos."""
    return references.find_repair_candidates(read_feed(spark, folder))


def linked_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of customer references linked by rebooked orders."""
    return references.find_linked_accounts(read_feed(spark, folder).orders)


LINKED_CUSTOMER_ACCOUNTS_SQL = f"""{FEED_CTE}, bookings AS (
    SELECT DISTINCT customer_reference, order_reference FROM orders
    WHERE customer_reference <> '' AND order_reference <> ''
), links AS (
    SELECT DISTINCT a.customer_reference AS origin, b.customer_reference AS target
    FROM bookings a JOIN bookings b USING (order_reference) WHERE origin <> target
), reachable AS (
    SELECT origin, target FROM links
    UNION
    SELECT r.origin, l.target FROM reachable r JOIN links l ON l.origin = r.target
), members AS (
    SELECT origin AS customer_reference, min(target) AS group_reference FROM reachable GROUP BY ALL
)
SELECT * FROM members JOIN (
    SELECT group_reference, count(DISTINCT customer_reference) AS group_size,
        count(DISTINCT order_reference) AS group_orders
    FROM members JOIN bookings USING (customer_reference) GROUP BY ALL
) USING (group_reference)
"""
