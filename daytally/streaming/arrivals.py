"""Run the daily job as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.feed import ENTITIES
from daytally.jobs.daily import DailyJob
from daytally.operators.keyed import distinct_days
from daytally.sources.uploads import filter_batch_files
from daytally.streaming.job import MicroBatchWriter, StreamJob


class RunOnArrival(StreamJob):
    """Consumes `object_key` notifications and runs the daily job once all three files for a date have arrived.

    The batch date is parsed from the file name, so late files are assigned to the correct date. Any further
    notification for a complete date reprocesses it and overwrites its output. Other objects are ignored.
    A micro-batch replayed after a restart publishes only the unsent messages, with the same message IDs.
    """

    output_mode = "update"

    def __init__(self, job: DailyJob, root: str) -> None:
        super().__init__(job.source.spark, root)
        self._job = job

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Collect the entities received for each date. State is one row per date, so it needs no eviction."""
        return (
            filter_batch_files(stream_df)
            .groupBy("batch_date")
            .agg(F.collect_set("entity").alias("announced"))
        )

    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        self._job.run_days(
            distinct_days(batch_df.filter(F.size("announced") == len(ENTITIES))),
            run_id=writer.name,
        )
