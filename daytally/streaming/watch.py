"""Poll directories for new or overwritten files on storage systems without event notifications.

Spark's file source processes each path only once, so it would miss corrected files. These jobs list the
directories instead and compare each file's modification time and size with the stored values.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daytally.feed import ENTITIES
from daytally.functions.dates import file_name
from daytally.jobs.daily import INVALID_PRICE, OK, DailyJob
from daytally.operators.keyed import distinct_days
from daytally.operators.skew import broadcast_if_small
from daytally.plans.messages import MESSAGE_COLUMNS
from daytally.plans.profiles import ALL_ORDERS, Profile, reconcile
from daytally.session import cached, materialize, run_concurrently
from daytally.sinks.outbox import Outbox
from daytally.sinks.transports import Transport
from daytally.sources import uploads as objects
from daytally.sources.bucket_files import BucketFiles
from daytally.sources.uploads import BATCH_KEY
from daytally.storage.folder import Folder
from daytally.storage.table import Table
from daytally.streaming.job import MicroBatchWriter, StreamJob

UNREADABLE = "unreadable"

_FILE_VERSION_COLUMNS = ["path", "modificationTime", "length"]
_SEEN_FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, wave int"
_RUN_KEY_SCHEMA = "bucket_name string, batch_date date, wave int"


class FolderWatcher(StreamJob):
    """Polls for changed files. Each poll's change set gets a sequence number, `wave`, starting at 1.

    A change set is stored before processing and marked complete afterwards, so a restart retries an unfinished one.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._seen = Table(spark, f"{root}/seen", _SEEN_FILES_SCHEMA)

    def look(self) -> None:
        """Process files that were added or modified since the last poll."""
        self._finish_wave()
        # Force a sort-merge join: paths compress so well that Spark would try to broadcast even a very large table.
        changed_files = materialize(
            self.listing()
            .select(*_FILE_VERSION_COLUMNS)
            .join(self._seen.read().hint("merge"), _FILE_VERSION_COLUMNS, "left_anti")
        )
        if not changed_files.isEmpty():
            change_set_id = self._seen.notes().get("found", 0) + 1
            self._seen.append(
                changed_files.withColumn("wave", F.lit(change_set_id)),
                {"found": change_set_id},
            )
            self._finish_wave()

    def keep_looking(self, interval: str) -> StreamingQuery:
        """Poll at an interval such as '1 minute' until the returned query is stopped."""
        return self.start(
            self.spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1),
            interval,
        )

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return the current listing of watched files, with the schema of Spark's `binaryFile` source."""

    @abstractmethod
    def handle(self, changed_files: DataFrame, change_set_id: int) -> None:
        """Process each `path` in a change set. Must be idempotent and safe to retry after a partial failure."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        self.look()

    def _finish_wave(self) -> None:
        change_set_id = self._seen.notes().get("found", 0)
        if change_set_id > self._seen.notes().get("handled", 0):
            self.handle(
                self._seen.read().filter(F.col("wave") == change_set_id), change_set_id
            )
            self._seen.annotate({"handled": change_set_id})


class DailyFileWatcher(FolderWatcher):
    """Runs the daily job once all three files for a date are in `source`, and reruns it when any of them changes."""

    def __init__(self, job: DailyJob, source: str, root: str) -> None:
        super().__init__(job.source.spark, root)
        self._job = job
        self._source = Folder(self.spark, source)

    def listing(self) -> DataFrame:
        return self.spark.read.format("binaryFile").load(
            self._source.address(), recursiveFileLookup=True
        )

    def handle(self, changed_files: DataFrame, change_set_id: int) -> None:
        depth = len(
            [segment for segment in self._source.address().split("/") if segment]
        )
        batch_files = objects.filter_batch_files(
            changed_files.select(
                F.get(F.split("path", "/+"), depth).alias("object_key")
            )
        )
        existing_names = set(self._source.names())
        complete_dates = [
            day
            for day in distinct_days(batch_files)
            if {file_name(entity, day) for entity in ENTITIES} <= existing_names
        ]
        self._job.run_days(complete_dates, run_id=f"{self.root}/{change_set_id}")


class BucketWatcher(FolderWatcher):
    """Watches multiple shops' buckets, processing and publishing each complete batch when any of its files changes.

    Each run is recorded in `runs` with its `outcome` and any failure `reason`. A successful run supersedes the
    batch's messages by appending new ones under its `wave`, so no other batch is rewritten. A failed run publishes
    nothing and keeps the previous messages. Message IDs have the format `<wave>/<random>/<bucket_name>`.
    """

    def __init__(
        self,
        spark: SparkSession,
        buckets: Sequence[str],
        root: str,
        profile: Profile = ALL_ORDERS,
        transport: Transport | None = None,
    ) -> None:
        super().__init__(spark, root)
        self._buckets = list(buckets)
        self._profile = profile
        self._transport = transport
        message_fields = ", ".join(map(" ".join, MESSAGE_COLUMNS.items()))
        self._messages = Table(
            spark,
            f"{root}/messages",
            f"{_RUN_KEY_SCHEMA}, attempt bigint, {message_fields}",
            by_day="batch_date",
        )
        self.runs = Table(
            spark,
            f"{root}/runs",
            f"{_RUN_KEY_SCHEMA}, attempt bigint, outcome string, reason string",
        )

    def read(self) -> DataFrame:
        """Return the summaries and errors from the latest successful run of each batch."""
        latest_attempts = (
            self.runs.read()
            .filter(F.col("outcome") == OK)
            .groupBy(*BATCH_KEY)
            .agg(F.max("attempt"))
        )
        latest_messages = self._messages.read().join(
            latest_attempts.toDF(*BATCH_KEY, "attempt"),
            [*BATCH_KEY, "attempt"],
            "left_semi",
        )
        return latest_messages.drop("attempt")

    def listing(self) -> DataFrame:
        return BucketFiles(self.spark, self._buckets).listing()

    def handle(self, changed_files: DataFrame, change_set_id: int) -> None:
        outbox = Outbox(self.spark, f"{self.root}/outboxes/{change_set_id}")
        if self.runs.notes().get("wave", 0) < change_set_id:
            self._run(changed_files, change_set_id, outbox)
        if self._transport:
            outbox.publish(self._transport, days_per_step=1)

    @staticmethod
    def trace(messages: DataFrame) -> DataFrame:
        """Add `wave` and `bucket_name` columns parsed from the `message_id` of received messages."""
        change_set_id, _, bucket_name = (
            F.split("message_id", "/", 3)[index] for index in range(3)
        )
        return messages.withColumns(
            {"wave": change_set_id.cast("int"), "bucket_name": bucket_name}
        )

    def _run(
        self, changed_files: DataFrame, change_set_id: int, outbox: Outbox
    ) -> None:
        """Process the affected batches. Messages are neither published nor visible until the final commit to `runs`."""
        affected_batches = materialize(
            objects.filter_batch_files(
                changed_files.select(*objects.parse_object_path())
            )
            .select(*BATCH_KEY)
            .distinct()
        )
        source = BucketFiles(self.spark, self._buckets)
        batch_files = objects.filter_batch_files(
            source.listing().select("*", *objects.parse_object_path())
        )
        affected_files = batch_files.join(
            broadcast_if_small(affected_batches), list(BATCH_KEY), "left_semi"
        )
        files = objects.get_latest_batch_files(
            objects.to_uploads(source.with_content(affected_files))
        )
        run_metadata = {
            "wave": F.lit(change_set_id),
            "attempt": F.lit(self._messages.version()),
        }
        with cached(files), reconcile(
            objects.to_feed(files.filter("batch_ok")), self._profile
        ) as result:
            messages = materialize(result.messages.withColumns(run_metadata))
            message_id = F.concat_ws("/", "wave", F.expr("uuid()"), "bucket_name")
            write_outbox = partial(
                outbox.store,
                messages,
                distinct_days(messages),
                self._profile.layout,
                message_id,
            )
            run_concurrently(
                self.spark, partial(self._messages.append, messages), write_outbox
            )
            self.runs.append(
                _outcomes(files, result.stopped).withColumns(run_metadata),
                {"wave": change_set_id},
            )


def _outcomes(files: DataFrame, aborted_batches: DataFrame) -> DataFrame:
    """Return the `outcome` and failure `reason` for each batch that has all three files."""
    file_error = F.when(
        F.col("status") != "ok", F.concat_ws(" ", "entity", "status", "missing_columns")
    )
    error_summary = F.array_join(F.sort_array(F.collect_list(file_error)), "; ").alias(
        "faults"
    )
    batches = (
        files.groupBy(*BATCH_KEY)
        .agg(F.count("*").alias("files"), error_summary)
        .filter(F.col("files") == len(ENTITIES))
    )
    is_unreadable = F.col("faults") != ""
    is_aborted = F.isnotnull("order_reference")
    return batches.join(aborted_batches, list(BATCH_KEY), "left").select(
        *BATCH_KEY,
        F.when(is_unreadable, UNREADABLE)
        .when(is_aborted, INVALID_PRICE)
        .otherwise(OK)
        .alias("outcome"),
        F.when(is_unreadable, F.col("faults"))
        .otherwise(F.concat(F.lit("order "), "order_reference"))
        .alias("reason"),
    )
