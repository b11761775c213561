"""Daily customer summaries, validation errors and the output messages built from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.jobs.daily import DailyJob
from daytally.operators.reshape import union_by_name
from daytally.plans import ordering, summaries, validation
from daytally.plans.books import FeedAggregates, JoinedFeedAggregates
from daytally.plans.messages import (
    ALL_ORDERS_LAYOUT,
    COMPACT_LAYOUT,
    ERROR,
    SUMMARY,
    union_messages,
    to_typed_messages,
)
from daytally.plans.profiles import ALL_ORDERS, ITEM_DRIVEN, MATCHED, Profile
from daytally.queries.definitions import FEED_CTE
from daytally.session import new_scratch_path, materialize
from daytally.sinks import transports
from daytally.sinks.json_files import write_json_arrays
from daytally.sources.tables import FeedTables, read_feed


def summary_all_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily order row count and spend per known customer. Invalid prices count as 0."""
    return _build_summary(spark, folder, ALL_ORDERS).drop("invalid_prices")


SUMMARY_ALL_ORDERS_SQL = (
    f"{FEED_CTE} SELECT * EXCLUDE (invalid_prices) FROM all_orders_summary"
)


def summary_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Return each known customer's daily spend and count of distinct orders with items. Invalid prices count as 0."""
    return _build_summary(spark, folder, MATCHED)


SUMMARY_MATCHED_SQL = f"{FEED_CTE} SELECT * FROM matched_summary"


def summary_item_driven(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily distinct order count and spend per customer, known or not, that items are attributed to."""
    return _build_summary(spark, folder, ITEM_DRIVEN)


SUMMARY_ITEM_DRIVEN_SQL = f"{FEED_CTE} SELECT * FROM item_driven_summary"

_ERROR_RECORDS = f"{FEED_CTE} SELECT 'error_message' AS type, * EXCLUDE (rule, row_id)"


def errors_referential(spark: SparkSession, folder: str) -> DataFrame:
    """Return one error record per order with an unknown customer and per item without an order."""
    return _build_error_records(spark, folder, validation.REFERENTIAL_RULES)


ERRORS_REFERENTIAL_SQL = f"{_ERROR_RECORDS} FROM referential_errors"


def errors_item_driven(spark: SparkSession, folder: str) -> DataFrame:
    """Return one error record per item with a negative price and per item that does not resolve to a customer."""
    return _build_error_records(spark, folder, validation.ITEM_DRIVEN_RULES)


ERRORS_ITEM_DRIVEN_SQL = f"{_ERROR_RECORDS} FROM item_driven_errors"


def check_unknown_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return one error record per order with an unknown customer. Does not scan the items table."""
    return _build_error_records(spark, folder, [validation.UNKNOWN_CUSTOMER])


CHECK_UNKNOWN_CUSTOMER_SQL = (
    f"{_ERROR_RECORDS} FROM all_errors WHERE rule = 'unknown_customer'"
)


def check_unknown_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return one error record per item without an order. Does not scan the customers table."""
    return _build_error_records(spark, folder, [validation.UNKNOWN_ORDER])


CHECK_UNKNOWN_ORDER_SQL = (
    f"{_ERROR_RECORDS} FROM all_errors WHERE rule = 'unknown_order'"
)


def check_negative_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return one error record per item whose price has a negative numeric prefix. Scans only the items table."""
    return _build_error_records(spark, folder, [validation.NEGATIVE_PRICE])


CHECK_NEGATIVE_PRICE_SQL = (
    f"{_ERROR_RECORDS} FROM all_errors WHERE rule = 'negative_price'"
)


def check_undefined_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return one error record per item that has no order, or whose first order row has no customer reference."""
    return _build_error_records(spark, folder, [validation.UNDEFINED_CUSTOMER])


CHECK_UNDEFINED_CUSTOMER_SQL = (
    f"{_ERROR_RECORDS} FROM all_errors WHERE rule = 'undefined_customer'"
)


def error_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return the errors from all four validation rules with their source row IDs."""
    errors_df = validation.find_errors_with_row_ids(
        read_feed(spark, folder), validation.ALL_RULES
    )
    return errors_df.select(
        "rule",
        "row_id",
        "batch_date",
        "customer_reference",
        "order_reference",
        "message",
    )


ERROR_TRACE_SQL = f"{FEED_CTE} SELECT * FROM all_errors"


def compact_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return summaries and errors in the compact layouts, as columns and as JSON. Invalid prices count as 0."""
    return _messages(spark, folder).select(
        "batch_date",
        F.when(F.col("type") == SUMMARY, "summary").otherwise("error").alias("kind"),
        *COMPACT_LAYOUT.fields(SUMMARY),
        F.col("message").alias("error_message"),
        COMPACT_LAYOUT.encode().alias("payload"),
    )


COMPACT_MESSAGES_SQL = f"""{FEED_CTE}
SELECT batch_date, 'summary' AS kind, customer_reference, total_price AS total_amount_spent,
    order_count AS number_of_orders, NULL AS error_message,
    to_json(struct_pack(customer_reference, total_amount_spent := total_price, number_of_orders := order_count))
        ::VARCHAR AS payload
FROM all_orders_summary
UNION ALL
SELECT batch_date, 'error', customer_reference, NULL, NULL, message,
    to_json(struct_pack(customer_reference, error_message := message))::VARCHAR
FROM referential_errors
"""


def route_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each message's destination and payload for every transport (dry run)."""
    messages = materialize(_messages(spark, folder)).withColumn(
        "record", ALL_ORDERS_LAYOUT.encode()
    )
    presets = (
        transports.sqs("results"),
        transports.amqp("localhost"),
        transports.mqtt("localhost"),
    )
    routed = union_by_name(
        preset.route(messages).withColumn("transport", F.lit(preset.name))
        for preset in presets
    )
    return routed.select("transport", "batch_date", "type", "destination", "payload")


ROUTE_MESSAGES_SQL = f"""{FEED_CTE}, records AS (
    SELECT batch_date, type, customer_reference AS subject, 'data_queue' AS queue, 'customer_messages' AS topic,
        to_json(struct_pack(type, customer_reference, orders := order_count, total_price := total_price))
            ::VARCHAR AS text
    FROM (SELECT 'customer_message' AS type, * FROM all_orders_summary)
    UNION ALL
    SELECT batch_date, type, order_reference, 'data_queue_error', 'error_messages',
        to_json(struct_pack(type, customer_reference, order_reference, message))::VARCHAR
    FROM (SELECT 'error_message' AS type, * FROM referential_errors)
)
SELECT 'sqs' AS transport, batch_date, type, 'results' AS destination,
    json_object('Id', subject, 'MessageBody', text)::VARCHAR AS payload FROM records
UNION ALL SELECT 'amqp', batch_date, type, queue, text FROM records
UNION ALL SELECT 'mqtt', batch_date, type, topic, text FROM records
"""


def json_records_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job over all days without a broker and return the records from its two JSON outputs."""
    source = FeedTables(spark, folder)
    job = DailyJob(source, new_scratch_path(spark, "json-records"))
    job.run_days(source.days())
    return job.json.read()


JSON_RECORDS_SINK_SQL = f"{FEED_CTE} SELECT * FROM all_orders_messages"


def ordered_output(spark: SparkSession, folder: str) -> DataFrame:
    """Number each day's all-orders messages in publish order: summaries first, then errors by rule."""
    return ordering.number_all_orders_messages(read_feed(spark, folder))


ORDERED_OUTPUT_SQL = f"""{FEED_CTE}
SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY section, row_id) AS seq
FROM (
    SELECT batch_date, rule AS section, row_id, customer_reference, order_reference FROM referential_errors
    UNION ALL
    SELECT batch_date, 'summary', min(row_id), customer_reference, NULL FROM listed_orders
    GROUP BY batch_date, customer_reference
)
"""


def ordered_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Number each day's matched summaries by customer reference and item-driven summaries by first occurrence."""
    return ordering.number_summaries(read_feed(spark, folder))


ORDERED_SUMMARIES_SQL = f"""{FEED_CTE}
SELECT batch_date, 'matched' AS profile, customer_reference,
    row_number() OVER (PARTITION BY batch_date ORDER BY customer_reference) AS seq
FROM matched_summary
UNION ALL
SELECT batch_date, 'item_driven', customer_reference, row_number() OVER (PARTITION BY batch_date ORDER BY min(row_id))
FROM credited_items GROUP BY batch_date, customer_reference
"""


def json_array_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write each day's errors in order as JSON arrays of up to 100 records and return the pages."""
    pages = materialize(ordering.paginate_errors(read_feed(spark, folder)))
    write_json_arrays(pages, new_scratch_path(spark, "error-arrays"))
    return pages


JSON_ARRAY_EXPORT_SQL = f"""{FEED_CTE}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY rule, row_id) AS seq,
        to_json(struct_pack(type, customer_reference, order_reference, message))::VARCHAR AS record
    FROM (SELECT 'error_message' AS type, * FROM referential_errors)
)
SELECT batch_date, coalesce((seq - 1) // 100, 0) + 1 AS page_no, count(seq)::INT AS record_count,
    arg_min(order_reference, seq) AS first_order_reference, arg_max(order_reference, seq) AS last_order_reference,
    concat('[', string_agg(record, ',' ORDER BY seq), ']') AS json_text
FROM days LEFT JOIN numbered USING (batch_date)
GROUP BY batch_date, page_no
"""


def _build_summary(spark: SparkSession, folder: str, profile: Profile) -> DataFrame:
    return profile.summarise(FeedAggregates(read_feed(spark, folder), profile.parse))


def _build_error_records(
    spark: SparkSession, folder: str, rules: Sequence[validation.ValidationRule]
) -> DataFrame:
    errors_df = validation.errors(FeedAggregates(read_feed(spark, folder)), rules)
    return to_typed_messages(errors_df, ERROR).select(
        "batch_date", *ALL_ORDERS_LAYOUT.fields(ERROR)
    )


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    aggregates = JoinedFeedAggregates(read_feed(spark, folder)).pinned()
    return union_messages(
        summaries.all_orders(aggregates),
        validation.errors(aggregates, ALL_ORDERS.rules),
        aggregates.batch,
    )
