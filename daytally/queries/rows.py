"""Row-level queries that join, filter, nest, parse and cast the data underlying the summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions import amounts
from daytally.jobs.quarantine import BuyerSplit, TypedLoad
from daytally.operators.reshape import union_by_name
from daytally.plans import lines
from daytally.plans.books import aggregate_items
from daytally.queries.definitions import FEED_CTE
from daytally.reports.quality import get_latest_daily_records
from daytally.session import new_scratch_path
from daytally.sources.tables import FeedTables, read_feed

_ORDER = ["customer_reference", "order_status", "order_reference", "order_timestamp"]
_ITEM = ["item_name", "quantity", "total_price"]
_CUSTOMER = ["first_name", "last_name", "status"]
_ORDER_DETAILS = ["customer_reference", "order_status", "order_timestamp"]
_FIRST_ORDER_LINE = ["batch_date", "id", "order_reference", *_ITEM, *_ORDER_DETAILS]
_ITEM_ROW_SQL = (
    "row_id, batch_date, id, order_reference, item_name, quantity, total_price"
)


def join_orders_items(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join orders to their items, whether or not the customer is known."""
    joined = lines.join_orders_to_items(read_feed(spark, folder))
    return joined.select(
        "order_row_id", "item_row_id", "batch_date", "id_x", *_ORDER, "id_y", *_ITEM
    )


JOIN_ORDERS_ITEMS_SQL = f"""{FEED_CTE}
SELECT o.row_id AS order_row_id, i.row_id AS item_row_id, o.id AS id_x, i.id AS id_y, o.* EXCLUDE (row_id, id),
    item_name, quantity, total_price
FROM orders o JOIN items i USING (batch_date, order_reference)
"""


def matched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join orders, items and customers, keeping all columns, to get the matched summary's detail rows."""
    row_id_columns = ["order_row_id", "item_row_id", "customer_row_id"]
    joined = lines.matched_lines(read_feed(spark, folder))
    return joined.select(
        *row_id_columns, "batch_date", "id_x", *_ORDER, "id_y", *_ITEM, "id", *_CUSTOMER
    )


MATCHED_LINES_SQL = f"""{FEED_CTE}
SELECT o.row_id AS order_row_id, i.row_id AS item_row_id, c.row_id AS customer_row_id, o.id AS id_x, i.id AS id_y,
    c.id, o.* EXCLUDE (row_id, id), item_name, quantity, total_price, first_name, last_name, status
FROM orders o JOIN items i USING (batch_date, order_reference) JOIN customers c USING (batch_date, customer_reference)
"""


def known_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Left join known customers' orders to their items to get the all-orders summary's detail rows."""
    joined = lines.known_order_lines(read_feed(spark, folder))
    return joined.select(
        "order_row_id",
        "item_row_id",
        "batch_date",
        "customer_reference",
        "order_reference",
        *_ITEM,
    )


KNOWN_ORDER_LINES_SQL = f"""{FEED_CTE}
SELECT o.row_id AS order_row_id, i.row_id AS item_row_id, batch_date, customer_reference, order_reference,
    item_name, quantity, total_price
FROM listed_orders o LEFT JOIN items i USING (batch_date, order_reference)
"""


def lookup_first_order(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each item to its first matching order row. Does not scan the customers table."""
    return lines.join_items_to_first_order(read_feed(spark, folder)).select(
        "item_row_id", "order_row_id", *_FIRST_ORDER_LINE
    )


LOOKUP_FIRST_ORDER_SQL = f"""{FEED_CTE}
SELECT i.row_id AS item_row_id, o.row_id AS order_row_id, batch_date, i.id, order_reference, item_name, quantity,
    total_price, customer_reference, order_status, order_timestamp
FROM items i LEFT JOIN first_orders o USING (batch_date, order_reference)
"""


def first_match_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Left join items to their first matching order and customer to get the item-driven summary's detail rows."""
    joined = lines.first_match_lines(read_feed(spark, folder))
    return joined.select(
        "item_row_id", "order_row_id", "customer_row_id", *_FIRST_ORDER_LINE, *_CUSTOMER
    )


FIRST_MATCH_LINES_SQL = f"""{FEED_CTE}
SELECT i.row_id AS item_row_id, o.row_id AS order_row_id, c.row_id AS customer_row_id, batch_date,
    if(c.row_id IS NULL, i.id, c.id) AS id, order_reference, item_name, quantity, total_price, customer_reference,
    order_status, order_timestamp, first_name, last_name, status
FROM items i LEFT JOIN first_orders o USING (batch_date, order_reference)
LEFT JOIN (
    SELECT * FROM customers QUALIFY row_id = min(row_id) OVER (PARTITION BY batch_date, customer_reference)
) c USING (batch_date, customer_reference)
"""


def semi_join_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full order rows for known customers as a cleaned orders feed."""
    return lines.get_orders_with_known_customer(read_feed(spark, folder))


SEMI_JOIN_ORDERS_SQL = f"{FEED_CTE} SELECT * FROM listed_orders"


def anti_join_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full order rows for unknown customers, to send back to the seller."""
    return lines.get_orders_with_unknown_customer(read_feed(spark, folder))


ANTI_JOIN_ORDERS_SQL = f"{FEED_CTE} SELECT * FROM orders ANTI JOIN customers USING (batch_date, customer_reference)"


def anti_join_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full item rows with no matching order, to send back to the seller."""
    return lines.get_orphan_items(read_feed(spark, folder))


ANTI_JOIN_ITEMS_SQL = f"{FEED_CTE} SELECT {_ITEM_ROW_SQL} FROM items ANTI JOIN orders USING (batch_date, order_reference)"


def filter_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full item rows whose price has a negative numeric prefix, such as refunds."""
    return lines.get_items_with_negative_price(read_feed(spark, folder))


FILTER_NEGATIVE_SQL = f"{FEED_CTE} SELECT {_ITEM_ROW_SQL} FROM items WHERE is_negative"


def sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate items by day and order: row count, total price, and counts of invalid and negative prices."""
    return aggregate_items(
        read_feed(spark, folder).items, ["batch_date", "order_reference"]
    )


SUM_BY_KEY_SQL = f"""{FEED_CTE}
SELECT batch_date, order_reference, count(*) AS item_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_price,
    count(*) - count(amount) AS invalid_prices, count(*) FILTER (is_negative) AS negative_prices
FROM items GROUP BY ALL
"""


def last_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each day's customers and orders by reference, keeping the last row in file order."""
    return get_latest_daily_records(read_feed(spark, folder))


LAST_ROW_PER_KEY_SQL = f"""{FEED_CTE}
SELECT * FROM (
    SELECT 'customers' AS entity, customer_reference AS reference, * FROM customers
    UNION ALL BY NAME
    SELECT 'orders' AS entity, order_reference AS reference, * EXCLUDE (order_reference) FROM orders
) QUALIFY row_id = max(row_id) OVER (PARTITION BY entity, batch_date, reference)
"""


def collect_items_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each order's items into arrays in file order, with up to 1,000 items per page."""
    return lines.paginate_items(read_feed(spark, folder))


COLLECT_ITEMS_BY_ORDER_SQL = f"""{FEED_CTE}
SELECT batch_date, order_reference, (place - 1) // 1000 + 1 AS page_no, count(*)::INT AS item_count,
    list(struct_pack(row_id, id, item_name, quantity, total_price) ORDER BY row_id) AS item_list
FROM (SELECT *, row_number() OVER (PARTITION BY batch_date, order_reference ORDER BY row_id) AS place FROM items)
GROUP BY batch_date, order_reference, page_no
"""


def split_blank_key(spark: SparkSession, folder: str) -> DataFrame:
    """Write items with and without a resolved customer reference to separate tables and return their union."""
    job = BuyerSplit(spark, new_scratch_path(spark, "buyer-split"))
    job.run(read_feed(spark, folder))
    tables = {"present": job.present, "blank": job.blank}
    return union_by_name(
        table.read().withColumn("side", F.lit(side)) for side, table in tables.items()
    )


SPLIT_BLANK_KEY_SQL = f"""{FEED_CTE}
SELECT row_id, batch_date, order_reference, buyer AS customer_reference, if(buyer <> '', 'present', 'blank') AS side
FROM credited_items
"""


def parse_amount_strict(
    spark: SparkSession, folder: str, *, fail: bool = False
) -> DataFrame:
    """Parse each price and label it 'ok', 'blank' or 'malformed'. With `fail`, any non-ok price raises an error."""
    price_text = F.col("price_text")
    parse_amount = amounts.required_amount if fail else amounts.strict_amount
    parsed = _read_prices(spark, folder).withColumn("amount", parse_amount(price_text))
    return parsed.select(
        "row_id",
        price_text,
        amounts.price_status(price_text, F.col("amount")).alias("status"),
        "amount",
    )


PARSE_AMOUNT_STRICT_SQL = rf"""{FEED_CTE}
SELECT row_id, total_price AS price_text, amount,
    CASE WHEN amount IS NOT NULL THEN 'ok' WHEN regexp_matches(total_price, '[^ \t\n\v\f\r]') THEN 'malformed'
        ELSE 'blank' END AS status
FROM items
"""


def parse_amount_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each price's numeric prefix, as the item-driven profile does, and flag negative values."""
    price_text = F.col("price_text")
    parsed_columns = {
        "amount": amounts.lenient_amount(price_text),
        "is_negative": amounts.starts_negative(price_text),
    }
    return _read_prices(spark, folder).withColumns(parsed_columns)


PARSE_AMOUNT_LENIENT_SQL = f"""{FEED_CTE}
SELECT row_id, total_price AS price_text, coalesce(prefix_amount, 0)::DECIMAL(18, 2) AS amount, is_negative FROM items
"""


def typed_tables_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed into typed tables, quarantining invalid rows, and return each row's numeric cast results."""
    job = TypedLoad(spark, new_scratch_path(spark, "typed-load"))
    job.run(FeedTables(spark, folder).frames)
    return job.audit()


TYPED_TABLES_LOAD_SQL = rf"""{FEED_CTE}, raw AS (
    SELECT 'customers' AS entity, row_id, batch_date, id FROM customers
    UNION ALL BY NAME SELECT 'orders' AS entity, row_id, batch_date, id, order_timestamp FROM orders
    UNION ALL BY NAME SELECT 'items' AS entity, row_id, batch_date, id, quantity, total_price, amount FROM items
), parsed AS (
    SELECT *, [TRY_CAST(regexp_extract(text, '^[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*$', 1) AS BIGINT)
        FOR text IN [id, order_timestamp, quantity]] AS numbers
    FROM raw
)
SELECT entity, row_id, batch_date, numbers[1] AS id, numbers[2] AS order_timestamp,
    TRY_CAST(numbers[3] AS INT) AS quantity, amount AS total_price,
    concat_ws(',',
        if(p.id <> '' AND numbers[1] IS NULL, 'id', NULL),
        if(p.order_timestamp <> '' AND numbers[2] IS NULL, 'order_timestamp', NULL),
        if(p.quantity <> '' AND TRY_CAST(numbers[3] AS INT) IS NULL, 'quantity', NULL),
        if(p.total_price <> '' AND amount IS NULL, 'total_price', NULL)) AS bad_columns
FROM parsed p
"""


def _read_prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder).items.select(
        "row_id", F.col("total_price").alias("price_text")
    )
