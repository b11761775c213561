"""CLI subcommand handlers. Each prints its results as JSON Lines and returns an exit code."""

from __future__ import annotations

import json
import os
from argparse import Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from daytally.jobs.backfill import Backfill
from daytally.jobs.bucket_ingest import BucketIngest
from daytally.jobs.buckets import BucketJob
from daytally.jobs.daily import OK, DailyJob, DayStatus
from daytally.jobs.ingest import ingest_days
from daytally.jobs.round_trip import run_round_trip
from daytally.jobs.standing import CustomerMaster, CustomerTotals, OrderBook
from daytally.plans.messages import COMPACT_LAYOUT
from daytally.plans.profiles import PROFILES
from daytally.queries import catalogue
from daytally.reports.deliveries import DeliveryAudit
from daytally.reports.spend import compute_daily_summaries
from daytally.sinks import transports
from daytally.sinks.clients import Credentials
from daytally.sinks.outbox import Outbox
from daytally.sinks.recording import CallLog
from daytally.sources.dated_files import DatedFiles
from daytally.sources.queue import Queue
from daytally.sources.tables import FeedTables, read_table
from daytally.sources.uploads import read_buckets
from daytally.storage.table import Table
from daytally.streaming.corrections import BucketErrorReports
from daytally.streaming.items import CustomerSpend, OrderItemMatch
from daytally.streaming.messages import (
    DecodedMessages,
    HourlyErrorCounts,
    Inbox,
    LatestSummaries,
)
from daytally.streaming.watch import FolderWatcher, BucketWatcher, DailyFileWatcher

# Read the password from the environment to keep it out of process listings and shell history.
PASSWORD_ENV_VAR = "DAYTALLY_BROKER_PASSWORD"

# Maps each transport to its factory and the CLI options it accepts besides the address and credentials.
TRANSPORTS = {
    "sqs": (transports.sqs, ("region", "endpoint_url")),
    "amqp": (
        transports.amqp,
        ("port", "virtual_host", "summary_queue", "error_queue", "durable"),
    ),
    "mqtt": (transports.mqtt, ("port", "summary_topic", "error_topic", "pause")),
}
STREAMS = {
    "decoded-messages": DecodedMessages,
    "latest-summaries": LatestSummaries,
    "error-counts": HourlyErrorCounts,
    "customer-spend": CustomerSpend,
    "order-item-match": OrderItemMatch,
    "bucket-errors": BucketErrorReports,
}


def run(spark: SparkSession, options: Namespace) -> int:
    """Reconcile the files for the given dates, write the results, and publish them if a broker is set."""
    return _report_statuses(
        _build_daily_job(spark, options).run_days(_get_batch_dates(options))
    )


def watch(spark: SparkSession, options: Namespace) -> int:
    """Process each day once all three of its files arrive, and reprocess it when one is overwritten."""
    return _run_watcher(
        DailyFileWatcher(
            _build_daily_job(spark, options), options.source, f"{options.output}/watch"
        ),
        options,
    )


def publish(spark: SparkSession, options: Namespace) -> int:
    """Publish the days in the outbox that are not marked as sent, for example after a broker outage."""
    sent_counts = Outbox(spark, f"{options.output}/outbox").publish(
        _transport(spark, options)
    )
    _print_json(messages_sent=sent_counts.total())
    return 0


def backfill(spark: SparkSession, options: Namespace) -> int:
    """Reconcile a date range into tables, skipping days completed by an earlier attempt."""
    job = Backfill(
        DatedFiles(spark, options.source), options.output, PROFILES[options.profile]
    )
    return _report_statuses(job.run(options.first, options.last))


def buckets(spark: SparkSession, options: Namespace) -> int:
    """Reconcile all days for multiple shops, each with its own bucket or directory of small files."""
    job = BucketJob(spark, options.output, PROFILES[options.profile])
    job.run(read_buckets(spark, options.bucket))
    return _report_failures(job.failures)


def watch_buckets(spark: SparkSession, options: Namespace) -> int:
    """Watch shop buckets, and reconcile and publish a batch whenever one of its files is added or overwritten."""
    transport = _transport(spark, options) if options.broker else None
    return _run_watcher(
        BucketWatcher(
            spark, options.bucket, options.output, PROFILES[options.profile], transport
        ),
        options,
    )


def ingest_buckets(spark: SparkSession, options: Namespace) -> int:
    """Ingest files from multiple shops into three tables, preserving any extra columns."""
    job = BucketIngest(spark, options.output)
    job.run(read_buckets(spark, options.bucket))
    return _report_failures(job.failures)


def consume(spark: SparkSession, options: Namespace) -> int:
    """Drain an SQS queue into a table, deleting each message once it is stored."""
    queue = Queue.sqs(options.queue_url, **_get_sqs_config(options))
    inbox = Inbox(spark, options.output, queue)
    if options.every:
        inbox.start(
            queue.deliveries(spark, options.pollers), options.every
        ).awaitTermination()
    else:
        inbox.drain(options.pollers)
    return 0


def round_trip(spark: SparkSession, options: Namespace) -> int:
    """Test a deployment: publish the given dates to a test queue, drain it, and compare sent and received messages."""
    transport = transports.sqs(options.queue_url, **_get_sqs_config(options))
    source = DatedFiles(spark, options.source)
    profile = PROFILES[options.profile]
    job = DailyJob(
        source, options.output, profile=profile, transport=transport, write_json=False
    )
    inbox = Inbox(
        spark,
        f"{options.output}/inbox",
        Queue.sqs(options.queue_url, **_get_sqs_config(options)),
    )
    statuses, audit_df = run_round_trip(
        job, inbox, _get_batch_dates(options), options.pollers
    )
    audit_rows = audit_df.collect()
    for row in audit_rows:
        _print_json(**row.asDict())
    return _report_statuses(statuses) or int(any(row.missing for row in audit_rows))


def ingest(spark: SparkSession, options: Namespace) -> int:
    """Ingest dated files into the Parquet feed tables that the merges, streams and queries read."""
    source = DatedFiles(spark, options.source, keep_extra=True)
    days = [day for day in source.days() if options.first <= day <= options.last]
    return _report_statuses(ingest_days(source, options.tables, days))


def merge(spark: SparkSession, options: Namespace) -> int:
    """Incrementally merge the given dates into the customer totals, customer master and order book tables."""
    days = _get_batch_dates(options)
    feed = FeedTables(spark, options.tables).read(days)
    customer_totals = CustomerTotals(spark, f"{options.output}/customer-totals")
    customer_master = CustomerMaster(spark, f"{options.output}/customer-master")
    order_book = OrderBook(spark, f"{options.output}/order-book")
    customer_totals.merge(compute_daily_summaries(feed), days)
    customer_master.merge(feed.customers)
    order_book.merge(feed.orders, feed.items)
    for target in (
        (customer_totals, customer_master, order_book) if options.fold else ()
    ):
        target.result.fold()
    _print_json(merged=days)
    return 0


def audit(spark: SparkSession, options: Namespace) -> int:
    """Compare the log of sent messages with the stored ones, write the differences, and print daily totals."""
    delivery_audit = DeliveryAudit(
        *(
            read_table(spark, options.tables, name)
            for name in ("sent_messages", "queue_messages")
        )
    )
    delivery_audit.differences().write.parquet(options.output)
    daily_totals = sorted(delivery_audit.daily_totals().collect())
    for row in daily_totals:
        _print_json(**row.asDict())
    return int(any(row.missing_count for row in daily_totals))


def stream(spark: SparkSession, options: Namespace) -> int:
    """Run a streaming job that updates its output as files are added to the Parquet tables."""
    job, stream_df = STREAMS[options.job].over_tables(
        spark, options.tables, options.output
    )
    job.start(stream_df, options.every).awaitTermination()
    return 0


def query(spark: SparkSession, options: Namespace) -> int:
    """Run a predefined query over the Parquet tables."""
    result_df = catalogue()[options.name](spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
    return 0


def files(spark: SparkSession, options: Namespace) -> int:
    """List the current data directories of an output table, for external tools to read."""
    table = Table.open(spark, options.table)
    for path in table.expired() if options.expired else table.folders():
        _print_json(address=path)
    return 0


def _get_batch_dates(options: Namespace) -> list[date]:
    return options.date or [date.today()]


def _build_daily_job(spark: SparkSession, options: Namespace) -> DailyJob:
    return DailyJob(
        DatedFiles(spark, options.source),
        options.output,
        profile=PROFILES[options.profile],
        transport=_transport(spark, options) if options.broker else None,
        write_json=not options.no_json,
        layout=COMPACT_LAYOUT if options.compact else None,
        ordered=options.ordered,
        page_size=options.page_size,
    )


def _run_watcher(watcher: FolderWatcher, options: Namespace) -> int:
    if options.every:
        watcher.keep_looking(options.every).awaitTermination()
    else:
        watcher.look()
    return 0


def _transport(spark: SparkSession, options: Namespace) -> transports.Transport:
    factory, option_names = TRANSPORTS[options.transport]
    kwargs = {
        name: getattr(options, name)
        for name in option_names
        if getattr(options, name) is not None
    }
    transport = factory(
        options.broker,
        login=_get_login(options),
        max_connections=options.max_connections,
        **kwargs,
    )
    if options.record_to:
        return transport.through(
            CallLog(spark, options.record_to).connect, dry_run=True
        )
    return transport


def _get_sqs_config(options: Namespace) -> dict:
    return {
        "region": options.region,
        "endpoint_url": options.endpoint_url,
        "login": _get_login(options),
    }


def _get_login(options: Namespace) -> Credentials | None:
    return (
        Credentials(options.username, os.environ.get(PASSWORD_ENV_VAR, ""))
        if options.username
        else None
    )


def _report_statuses(statuses: Sequence[DayStatus]) -> int:
    fields = (
        "batch_date",
        "outcome",
        "status_code",
        "reason",
        "sent_over",
        "summaries_sent",
        "errors_sent",
    )
    for status in statuses:
        _print_json(**{name: getattr(status, name) for name in fields})
    return int(any(status.outcome != OK for status in statuses))


def _report_failures(failures: Table) -> int:
    count = failures.read().count()
    _print_json(failures=count)
    return int(count > 0)


def _print_json(**fields) -> None:
    print(json.dumps(fields, default=str))
