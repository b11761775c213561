"""Per-shop error reports, updated incrementally as files are uploaded and corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators.keyed import distinct_days, prefilter_by_keys
from daytally.operators.reshape import union_by_name
from daytally.plans.books import FeedAggregates
from daytally.plans.validation import REFERENTIAL_RULES, errors
from daytally.session import cached, materialize
from daytally.sources import uploads as objects
from daytally.sources.tables import SCHEMAS
from daytally.sources.uploads import BATCH_KEY
from daytally.storage.table import Table
from daytally.streaming.job import LiveResult, MicroBatchWriter

_UPLOADS_SCHEMA = f"{SCHEMAS['bucket_uploads']}, batch_date date"
_REPORTS_SCHEMA = (
    "bucket_name string, batch_date date, revision bigint, customer_reference string, order_reference string, "
    "message string"
)


class BucketErrorReports(LiveResult):
    """Consumes a stream of uploads and reports referential integrity errors in each batch's latest files.

    Each batch that receives an upload is revalidated and its report is appended as a new revision, which
    avoids rewriting the reports of other batches. Every revision has a marker row with a null message.
    If the files are unusable, the revision contains only the marker, which retracts the previous report.
    """

    source = "bucket_uploads"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._uploads = Table(
            spark, f"{root}/uploads", _UPLOADS_SCHEMA, by_day="batch_date"
        )
        self.reports = Table(
            spark, f"{root}/reports", _REPORTS_SCHEMA, by_day="batch_date"
        )

    def read(self) -> DataFrame:
        """Return the errors from the latest revision of each batch."""
        reports = self.reports.read()
        is_marker = F.col("message").isNull()
        latest_revisions = (
            reports.filter(is_marker)
            .groupBy(*BATCH_KEY)
            .agg(F.max("revision").alias("revision"))
        )
        return (
            reports.filter(~is_marker)
            .join(latest_revisions, [*BATCH_KEY, "revision"], "left_semi")
            .drop("revision")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return objects.filter_batch_files(stream_df)

    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        writer.append(self._uploads, batch_df)
        affected_batches = materialize(batch_df.select(*BATCH_KEY).distinct())
        history = prefilter_by_keys(
            self._uploads.read(distinct_days(affected_batches)),
            affected_batches,
            BATCH_KEY,
        )
        files = (
            objects.get_latest_batch_files(history)
            .join(affected_batches, list(BATCH_KEY))
            .filter("batch_ok")
        )
        with cached(files):
            reports = union_by_name(
                [
                    affected_batches,
                    errors(FeedAggregates(objects.to_feed(files)), REFERENTIAL_RULES),
                ]
            )
            writer.append(
                self.reports,
                reports.withColumn("revision", F.lit(self.reports.version() + 1)),
            )
