"""Read Parquet tables from a directory. Each `<table>.parquet` is a single file or a directory of part files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.feed import ENTITIES, EXTRA, EXTRA_TYPE, FIELDS, Feed, FeedReadResult
from daytally.operators.keyed import distinct_days
from daytally.storage.folder import Folder


def _build_feed_schema(entity: str) -> str:
    return ", ".join(
        [
            "row_id bigint",
            "batch_date date",
            *(f"{name} string" for name in FIELDS[entity]),
        ]
    )


SCHEMAS = {
    "daily_customers": _build_feed_schema("customers"),
    "daily_orders": _build_feed_schema("orders"),
    "daily_items": _build_feed_schema("items"),
    "arrival_notices": "notice_id bigint, event_time timestamp, object_key string",
    "bucket_uploads": (
        "upload_id bigint, bucket_name string, object_key string, uploaded_at timestamp, file_bytes binary"
    ),
    "queue_messages": "message_id string, sent_at timestamp, body string",
    "sent_messages": "send_id bigint, sent_at timestamp, body string",
}


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS` without transforming it."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    base_path: str,
    name: str,
    max_bytes_per_trigger: int = 256 * 2**30,
) -> DataFrame:
    """Read one of the tables in `SCHEMAS` as a file stream, including files that are added later."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    if Folder(spark, base_path).is_folder(f"{name}.parquet"):
        return reader.parquet(f"{base_path}/{name}.parquet")
    # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
    return reader.parquet(f"{base_path}/{{{name}.parquet}}")


def read_feed(spark: SparkSession, base_path: str, *, keep_extra: bool = False) -> Feed:
    """Read all dates from the daily_customers, daily_orders and daily_items tables.

    If `keep_extra` is set, include the `extra` map of additional columns captured by `ingest`.
    """
    extra_ddl = f", {EXTRA} {EXTRA_TYPE}" if keep_extra else ""
    readers = {
        entity: spark.read.schema(_build_feed_schema(entity) + extra_ddl)
        for entity in ENTITIES
    }
    return Feed.of(
        {
            entity: reader.parquet(f"{base_path}/daily_{entity}.parquet")
            for entity, reader in readers.items()
        }
    )


class FeedTables:
    """A source for the daily jobs, backed by the three feed tables."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self.frames = {
            entity: read_table(spark, base_path, f"daily_{entity}")
            for entity in ENTITIES
        }

    def days(self) -> list[date]:
        return distinct_days(Feed.of(self.frames).batches())

    def intake(self, days: Sequence[date]) -> FeedReadResult:
        """Read `days` and report all of them as valid. A day with no rows represents header-only files."""
        return FeedReadResult(self.read(days), list(days), {})

    def read(self, days: Sequence[date]) -> Feed:
        date_filter = F.col("batch_date").isin(list(days))
        return Feed.of(
            {entity: df.filter(date_filter) for entity, df in self.frames.items()}
        )
