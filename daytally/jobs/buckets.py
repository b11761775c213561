"""Daily reconciliation for multiple shops in a single job, reading the CSV objects in their buckets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.jobs.daily import INVALID_PRICE
from daytally.operators.reshape import union_by_name
from daytally.plans.profiles import ALL_ORDERS, Profile, reconcile
from daytally.session import cached, run_concurrently
from daytally.sinks.json_files import JsonResults
from daytally.sources import uploads as objects
from daytally.storage.table import Table

_FAILURES_SCHEMA = (
    "bucket_name string, batch_date date, reason string, file_name string, missing_columns string, "
    "order_reference string"
)


class BucketJob:
    """Writes `<output>/summaries` and `<output>/errors` as JSON, and `<output>/failures` as a table.

    A batch is one bucket's files for one day. There can be millions, so failed batches are recorded in `failures`
    instead of raising. The `reason` is a file's validation status, or 'invalid_price' for an order with a bad price.
    """

    def __init__(
        self, spark: SparkSession, output: str, profile: Profile = ALL_ORDERS
    ) -> None:
        self._profile = profile
        self.json = JsonResults(
            spark, output, profile.layout, labels={"bucket_name": "string"}
        )
        self.failures = Table(spark, f"{output}/failures", _FAILURES_SCHEMA)

    def run(self, uploads: DataFrame) -> None:
        """Reconcile the latest upload of every batch file and overwrite all three outputs."""
        files = objects.get_latest_batch_files(uploads)
        with cached(files), reconcile(
            objects.to_feed(files.filter("batch_ok")), self._profile
        ) as result:
            invalid_files = (
                objects.check_batches(files)
                .filter(F.col("status") != "ok")
                .withColumnRenamed("status", "reason")
            )
            failures = union_by_name(
                [
                    invalid_files,
                    result.stopped.withColumn("reason", F.lit(INVALID_PRICE)),
                ]
            )
            writes = partial(self.json.write, result.messages), partial(
                self.failures.replace, failures
            )
            run_concurrently(uploads.sparkSession, *writes)
