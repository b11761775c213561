"""Base classes and helpers for streaming jobs.

Files and messages can arrive days late and must still be processed, so no watermark can safely evict
deduplication or join state. The jobs store this state in date-partitioned tables instead. Each micro-batch
reads only the partitions it needs, so old partitions incur only storage costs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daytally.sources.tables import stream_table
from daytally.storage.deltas import DeltaStore
from daytally.storage.table import Table

_MICRO_BATCH_METADATA_KEY = "micro_batch"


@dataclass(frozen=True)
class MicroBatchWriter:
    """Idempotent writer for a single micro-batch.

    Spark replays the last micro-batch after a restart. The batch name is committed atomically with its rows,
    so tables that already contain the batch are skipped.
    """

    name: str

    def append(self, table: Table | DeltaStore, df: DataFrame) -> None:
        if table.notes().get(_MICRO_BATCH_METADATA_KEY) != self.name:
            table.append(df, {_MICRO_BATCH_METADATA_KEY: self.name})


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `root` and resumes from there on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or with `availableNow` if none is given."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all currently available data and block until the query terminates."""
        self.start(stream_df).awaitTermination()

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""

    @abstractmethod
    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        """Write one micro-batch of prepared rows. Must be idempotent and safe to retry after a partial failure."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.process(batch_df, MicroBatchWriter(f"{query_id}/{batch_id}"))


class LiveResult(StreamJob):
    """Maintains a materialized view. Reads a single `source` table unless `over_tables` is overridden."""

    source: str

    @classmethod
    def over_tables(
        cls, spark: SparkSession, input_dir: str, root: str
    ) -> tuple[Self, DataFrame]:
        """Return a job at `root` and its input stream, read from the Parquet tables in `input_dir`."""
        return cls(spark, root), stream_table(spark, input_dir, cls.source)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the last committed micro-batch."""
