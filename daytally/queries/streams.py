"""Queries that run a streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.jobs.daily import DailyJob
from daytally.plans.messages import MESSAGE_COLUMNS
from daytally.queries.definitions import FEED_CTE, QUEUE_CTE, UPLOADS_CTE
from daytally.session import new_scratch_path
from daytally.sinks.recording import CallLog
from daytally.sources.queue import Queue
from daytally.sources.tables import FeedTables, stream_table
from daytally.streaming.arrivals import RunOnArrival
from daytally.streaming.corrections import BucketErrorReports
from daytally.streaming.items import CustomerSpend, OrderItemMatch
from daytally.streaming.job import LiveResult
from daytally.streaming.messages import (
    DecodedMessages,
    HourlyErrorCounts,
    Inbox,
    LatestSummaries,
)


def stream_on_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job for each day as soon as all three of its files have an arrival notice."""
    root = new_scratch_path(spark, "on-arrival")
    job = DailyJob(FeedTables(spark, folder), root, write_json=False)
    RunOnArrival(job, root).catch_up(stream_table(spark, folder, "arrival_notices"))
    return job.outbox.read().select("batch_date", *MESSAGE_COLUMNS)


STREAM_ON_ARRIVAL_SQL = f"""{FEED_CTE}
SELECT * FROM all_orders_messages WHERE batch_date NOT IN (SELECT batch_date FROM expected_files WHERE NOT announced)
"""


def stream_consume_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and store delivered messages. Delete calls are recorded instead of sent to a live queue."""
    root = new_scratch_path(spark, "inbox")
    inbox = Inbox(
        spark, root, Queue("results", CallLog(spark, f"{root}/deletes").connect)
    )
    inbox.catch_up(
        stream_table(spark, folder, "queue_messages").withColumn(
            "receipt", F.col("message_id")
        )
    )
    return inbox.read().drop("outbox_id")


STREAM_CONSUME_MESSAGES_SQL = (
    "SELECT DISTINCT message_id, sent_at, body FROM queue_messages"
)


def stream_decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all queue message formats into a common schema and quarantine malformed messages."""
    return _run_stream_and_read(DecodedMessages, spark, folder)


STREAM_DECODE_MESSAGES_SQL = f"""{QUEUE_CTE}
SELECT message_id, sent_at, enveloped, envelope_id,
    CASE WHEN is_summary THEN 'customer_message' WHEN r.message IS NOT NULL THEN 'error_message'
        ELSE 'invalid' END AS type,
    if(type = 'invalid', NULL, r.customer_reference) AS customer_reference,
    if(type = 'error_message', r.order_reference, NULL) AS order_reference,
    if(is_summary, r.order_count, NULL) AS order_count, if(is_summary, r.total_price, NULL) AS total_price,
    if(is_summary, NULL, r.message) AS message
FROM received r
"""


def stream_latest_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Keep only the latest summary per customer and day, since reruns can publish a day more than once."""
    return _run_stream_and_read(LatestSummaries, spark, folder)


STREAM_LATEST_SUMMARIES_SQL = f"""{QUEUE_CTE}
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_date, customer_reference, message_id, order_count, total_price,
    count(*) OVER (PARTITION BY sent_date, customer_reference) AS versions
FROM received WHERE is_summary
QUALIFY row_number() OVER (PARTITION BY sent_date, customer_reference ORDER BY sent_at DESC, message_id DESC) = 1
"""


def stream_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the queue's error messages by hour and message text, for alerting."""
    return _run_stream_and_read(HourlyErrorCounts, spark, folder)


STREAM_ERROR_COUNTS_SQL = f"""{QUEUE_CTE}
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, message, count(*) AS error_count,
    count(nullif(customer_reference, '')) AS with_customer, min(sent_at) AS first_at, max(sent_at) AS last_at
FROM received WHERE message IS NOT NULL GROUP BY ALL
"""


def stream_customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the item-driven summary as items arrive."""
    return _run_stream_and_read(CustomerSpend, spark, folder)


STREAM_CUSTOMER_SPEND_SQL = f"""{FEED_CTE}
SELECT batch_date, customer_reference, count(DISTINCT order_reference) AS order_count, count(*) AS item_rows,
    coalesce(sum(prefix_amount), 0)::DECIMAL(28, 2) AS total_price
FROM credited_items GROUP BY ALL
"""


def stream_order_item_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join streaming items to streaming orders within three days, leaving only true orphans unmatched."""
    return _run_stream_and_read(OrderItemMatch, spark, folder)


STREAM_ORDER_ITEM_MATCH_SQL = f"""{FEED_CTE}
SELECT i.row_id AS item_row_id, o.row_id AS order_row_id, i.batch_date AS item_date, o.batch_date AS order_date,
    i.order_reference, customer_reference
FROM items i LEFT JOIN orders o
    ON i.order_reference = nullif(o.order_reference, '') AND i.batch_date BETWEEN o.batch_date - 3 AND o.batch_date + 3
"""


def stream_bucket_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Update each shop's error reports as files arrive or are overwritten."""
    return _run_stream_and_read(BucketErrorReports, spark, folder)


STREAM_BUCKET_CORRECTIONS_SQL = f"""{UPLOADS_CTE}
SELECT bucket_name, batch_date, customer_reference, order_reference,
    'Customer reference not found in customers.' AS message
FROM (FROM usable_records WHERE entity = 'orders')
ANTI JOIN (FROM usable_records WHERE entity = 'customers') USING (bucket_name, batch_date, customer_reference)
UNION ALL
SELECT bucket_name, batch_date, NULL, order_reference, 'Order reference not found in orders.'
FROM (FROM usable_records WHERE entity = 'items')
ANTI JOIN (FROM usable_records WHERE entity = 'orders') USING (bucket_name, batch_date, order_reference)
"""


def _run_stream_and_read(
    kind: type[LiveResult], spark: SparkSession, folder: str
) -> DataFrame:
    job, stream = kind.over_tables(
        spark, folder, new_scratch_path(spark, kind.__name__)
    )
    job.catch_up(stream)
    return job.read()
