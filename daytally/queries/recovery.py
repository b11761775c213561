"""Recovery scenarios that run stateful jobs through interruptions, late-arriving files and replays."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession

from daytally.jobs.backfill import Backfill
from daytally.jobs.error_notices import ErrorNotices
from daytally.jobs.standing import CustomerMaster, CustomerTotals, OrderBook
from daytally.operators.keyed import distinct_days
from daytally.queries.definitions import FEED_CTE
from daytally.reports.deliveries import DeliveryAudit
from daytally.reports.spend import compute_daily_summaries
from daytally.session import new_scratch_path
from daytally.sinks import transports
from daytally.sinks.recording import OUTAGE_MESSAGE, CallLog
from daytally.sources.tables import FeedTables, read_feed, read_table

log = logging.getLogger(__name__)


def backfill_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the first half of the days, then the full range. `attempt` shows that no day was reprocessed."""
    source = FeedTables(spark, folder)
    backfill = Backfill(source, new_scratch_path(spark, "backfill"))
    first_half, _ = _split_in_half(distinct_days(source.frames["orders"]))
    backfill.run(date.min, max(first_half, default=date.min))
    backfill.run(date.min, date.max)
    return backfill.summaries.read()


BACKFILL_RESUME_SQL = f"""{FEED_CTE}, attempts AS (
    SELECT batch_date, if(row_number() OVER (ORDER BY batch_date) <= count(*) OVER () // 2, 1, 2) AS attempt
    FROM (SELECT DISTINCT batch_date FROM orders)
)
SELECT batch_date, customer_reference, order_count, total_price, attempt
FROM all_orders_messages JOIN attempts USING (batch_date) WHERE type = 'customer_message'
"""


def publish_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all errors, resuming after a simulated outage on the last day, and return every broker delivery."""
    root = new_scratch_path(spark, "publish-resume")
    notices = ErrorNotices(spark, root)
    notices.store(read_feed(spark, folder))
    broker = CallLog(spark, f"{root}/broker")
    transport = transports.amqp("localhost")

    days = distinct_days(notices.outbox.read())
    if days:
        try:
            failing_transport = transport.through(broker.with_outage_on(days[-1]))
            notices.outbox.publish(
                failing_transport, days, days_per_step=max(len(days) - 1, 1)
            )
        except PythonException as error:
            if OUTAGE_MESSAGE not in str(error):
                raise
            log.info("Publishing stopped with %s unsent", notices.outbox.unsent_days())
    notices.outbox.publish(transport.through(broker.connect))
    return notices.trace(broker.messages())


PUBLISH_RESUME_ERRORS_SQL = f"""{FEED_CTE}
SELECT if(rule = 'unknown_customer', 'orders', 'items') AS source, * EXCLUDE (rule) FROM referential_errors
"""


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages that were sent but not stored, or stored but not sent, and log the daily totals."""
    audit = DeliveryAudit(
        read_table(spark, folder, "sent_messages"),
        read_table(spark, folder, "queue_messages"),
    )
    for totals in sorted(audit.daily_totals().collect()):
        log.info("%s: %d sent, %d stored, %d missing, %d surplus", *totals)
    return audit.differences()


DELIVERY_AUDIT_SQL = """
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_date, body, count(send_id) AS sent_count,
    count(DISTINCT message_id) AS stored_count, greatest(sent_count - stored_count, 0) AS missing_count,
    greatest(stored_count - sent_count, 0) AS surplus_count
FROM (FROM sent_messages UNION ALL BY NAME FROM queue_messages)
GROUP BY sent_date, body HAVING sent_count <> stored_count
"""


def customer_totals_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert daily summaries into cumulative customer totals, replaying the last day to exercise idempotency."""
    source = FeedTables(spark, folder)
    totals = CustomerTotals(spark, new_scratch_path(spark, "customer-totals"))
    days = source.days()
    for batch_dates in (days[:-1], days[-1:], days[-1:]):
        totals.merge(compute_daily_summaries(source.read(batch_dates)), batch_dates)
    return totals.read()


CUSTOMER_TOTALS_UPSERT_SQL = f"""{FEED_CTE}
SELECT customer_reference, sum(order_count)::BIGINT AS order_count, sum(total_price)::DECIMAL(28, 2) AS total_price,
    count(*) AS active_days, min(batch_date) AS first_date, max(batch_date) AS last_date
FROM all_orders_summary GROUP BY ALL
"""


def customer_master_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert daily customer files into the customer master, loading the first day last to simulate late arrival."""
    source = FeedTables(spark, folder)
    customer_master = CustomerMaster(spark, new_scratch_path(spark, "customer-master"))
    days = distinct_days(source.frames["customers"])
    for batch_dates in (days[1:], days[:1]):
        customer_master.merge(source.read(batch_dates).customers)
    return customer_master.read()


CUSTOMER_MASTER_UPSERT_SQL = f"""{FEED_CTE}
SELECT * EXCLUDE (row_id, batch_date), min(batch_date) OVER (PARTITION BY customer_reference) AS first_date,
    batch_date AS last_date
FROM customers WHERE customer_reference <> ''
QUALIFY row_number() OVER (PARTITION BY customer_reference ORDER BY batch_date DESC, row_id DESC) = 1
"""


def order_book_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert orders and items into one current row per order in two loads, with many orders spanning both."""
    source = FeedTables(spark, folder)
    order_book = OrderBook(spark, new_scratch_path(spark, "order-book"))
    for batch_dates in _split_in_half(source.days()):
        feed = source.read(batch_dates)
        order_book.merge(feed.orders, feed.items)
    return order_book.read()


ORDER_BOOK_UPSERT_SQL = f"{FEED_CTE} SELECT * FROM order_book"


def _split_in_half(days: list[date]) -> tuple[list[date], list[date]]:
    return days[: len(days) // 2], days[len(days) // 2 :]
