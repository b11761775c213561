"""Consumers of the results queue. Each takes a stream of `message_id`, `sent_at` and `body`.

Messages are deduplicated by ID, however often or late they are delivered. A redelivery has the same
`sent_at` as the original, so only the IDs stored in that date's partition need to be checked.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.dates import utc_date, utc_hour
from daytally.operators.keyed import distinct_days, prefilter_by_keys, unmatched_keys
from daytally.operators.reshape import is_blank, union_by_name
from daytally.plans.decoding import INVALID, decode, with_record_fields
from daytally.plans.messages import ERROR, SUMMARY
from daytally.session import cached, materialize, run_concurrently
from daytally.sources.queue import Queue
from daytally.storage.deltas import DeltaStore
from daytally.storage.table import Table
from daytally.streaming.job import LiveResult, MicroBatchWriter, StreamJob

_MESSAGE_IDS_SCHEMA = "sent_date date, message_id string"


class Inbox(StreamJob):
    """Drains a queue into a table. A delivery is deleted by its `receipt` only after its body is stored.

    Stored messages with the same `outbox_id` are duplicates caused by producer retries.
    """

    def __init__(self, spark: SparkSession, root: str, queue: Queue) -> None:
        super().__init__(spark, root)
        self._queue = queue
        schema = (
            f"{_MESSAGE_IDS_SCHEMA}, sent_at timestamp, body string, outbox_id string"
        )
        self.table = Table(spark, f"{root}/messages", schema, by_day="sent_date")

    def read(self) -> DataFrame:
        return self.table.read().drop("sent_date")

    def drain(self, pollers: int = 8) -> None:
        """Poll the queue in successive micro-batches until one returns no messages."""
        version = None
        while version != self.table.version():
            version = self.table.version()
            self.catch_up(self._queue.deliveries(self.spark, pollers))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _with_sent_date(stream_df)

    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        # Queue reads are nondeterministic, so materialize the batch to store and delete the same messages.
        # For the same reason, replayed micro-batches are deduplicated by message ID rather than batch name.
        deliveries = materialize(batch_df)
        dates = distinct_days(deliveries, "sent_date")
        if dates:
            self.table.append(
                _deduplicate_deliveries(deliveries, self.table.read(dates))
            )
            self._queue.delete(deliveries)


class DecodedMessages(LiveResult):
    """Decodes messages into the typed `summaries` and `errors` tables and routes invalid ones to `quarantine`."""

    source = "queue_messages"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        common_fields = f"{_MESSAGE_IDS_SCHEMA}, sent_at timestamp, enveloped boolean, envelope_id string"
        table_specs = {
            SUMMARY: (
                "summaries",
                "customer_reference string, order_count bigint, total_price double",
            ),
            ERROR: (
                "errors",
                "customer_reference string, order_reference string, message string",
            ),
            INVALID: ("quarantine", "body string"),
        }
        self.tables = {
            message_type: Table(
                spark,
                f"{root}/{name}",
                f"{common_fields}, {fields}",
                by_day="sent_date",
            )
            for message_type, (name, fields) in table_specs.items()
        }

    def read(self) -> DataFrame:
        """Return all stored messages with their `type`."""
        messages = union_by_name(
            table.read().withColumn("type", F.lit(message_type))
            for message_type, table in self.tables.items()
        )
        record_cols = [
            "type",
            "customer_reference",
            "order_reference",
            "order_count",
            "total_price",
            "message",
        ]
        return messages.select(
            "message_id", "sent_at", "enveloped", "envelope_id", *record_cols
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _with_sent_date(stream_df)

    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        dates = distinct_days(batch_df, "sent_date")
        existing_ids = union_by_name(
            table.read(dates).select("message_id") for table in self.tables.values()
        )
        new_messages = decode(_deduplicate_deliveries(batch_df, existing_ids))
        writes = (
            partial(
                writer.append, table, new_messages.filter(F.col("type") == message_type)
            )
            for message_type, table in self.tables.items()
        )
        with cached(new_messages):
            run_concurrently(self.spark, *writes)


class _RunningAggregate(LiveResult):
    """An incremental aggregate, partitioned by `sent_date`, that includes each message exactly once.

    `prepare` maps each message to a partial aggregate, and `combine` merges the partial aggregates.
    Message IDs are committed last, so a micro-batch replayed before then treats the same messages as new.
    """

    source = "queue_messages"
    schema: str

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.result = DeltaStore(
            Table(spark, f"{root}/result", self.schema, by_day="sent_date"),
            self.combine,
        )
        self._seen = Table(
            spark, f"{root}/seen", _MESSAGE_IDS_SCHEMA, by_day="sent_date"
        )

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame: ...

    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        with cached(batch_df):
            dates = distinct_days(batch_df, "sent_date")
            new_messages = materialize(
                _deduplicate_deliveries(batch_df, self._seen.read(dates))
            )
        writer.append(self.result, new_messages)
        writer.append(self._seen, new_messages)


class LatestSummaries(_RunningAggregate):
    """Maintains the latest summary and the number of `versions` sent per customer and UTC date."""

    schema = (
        "sent_date date, customer_reference string, message_id string, order_count bigint, total_price double, "
        "versions bigint, sent_at timestamp"
    )

    def read(self) -> DataFrame:
        return self.result.read().drop("sent_at")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        summaries = (
            with_record_fields(_with_sent_date(stream_df))
            .filter("is_summary")
            .withColumn("versions", F.lit(1))
        )
        return summaries.select(*self.result.table.columns)

    def combine(self, df: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct("sent_at", "message_id", "order_count", "total_price")
        ).alias("latest")
        merged = df.groupBy("sent_date", "customer_reference").agg(
            latest, F.sum("versions").alias("versions")
        )
        return merged.select("*", "latest.*")


class HourlyErrorCounts(_RunningAggregate):
    """Counts errors per message text and UTC hour, including how many have a customer reference."""

    schema = (
        "sent_date date, hour_start timestamp, message string, error_count bigint, with_customer bigint, "
        "first_at timestamp, last_at timestamp"
    )

    def read(self) -> DataFrame:
        return self.result.read().drop("sent_date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        errors = with_record_fields(_with_sent_date(stream_df)).filter(
            F.col("message").isNotNull()
        )
        partial_agg_cols = {
            "hour_start": utc_hour("sent_at"),
            "error_count": F.lit(1),
            "with_customer": (~is_blank("customer_reference")).cast("int"),
            "first_at": F.col("sent_at"),
            "last_at": F.col("sent_at"),
        }
        return errors.withColumns(partial_agg_cols).select(
            "message_id", *self.result.table.columns
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("sent_date", "hour_start", "message").agg(
            F.sum("error_count").alias("error_count"),
            F.sum("with_customer").alias("with_customer"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )


def _with_sent_date(messages: DataFrame) -> DataFrame:
    return messages.withColumn("sent_date", utc_date("sent_at"))


def _deduplicate_deliveries(deliveries: DataFrame, existing: DataFrame) -> DataFrame:
    keys = ["message_id"]
    return unmatched_keys(
        deliveries.dropDuplicates(keys),
        prefilter_by_keys(existing.select(*keys), deliveries, keys),
        keys,
    )
