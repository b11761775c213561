"""Consumer for the results queue: poll from parallel tasks and delete messages once it is safe to do so."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daytally.session import ship_package_with_tasks
from daytally.sinks.clients import (
    SQS_MAX_ENTRIES,
    Delivery,
    Credentials,
    Receiver,
    SqsClient,
)

_DELIVERIES_PER_BATCH = 1_000
_DELIVERY_SCHEMA = pa.schema(
    dict.fromkeys(Delivery._fields, pa.string())
    | {"sent_at": pa.timestamp("us", tz="UTC")}
)


@dataclass(frozen=True)
class Queue:
    """A queue that redelivers a message unless it is deleted within the visibility timeout, `hide_seconds`.

    Each poll requests `messages_per_poll` messages and waits up to `wait_seconds`. In each micro-batch, a task
    polls until the queue is empty or `poll_seconds` have elapsed, which must leave time to persist the messages.
    """

    url: str
    connect: Callable[[], Receiver]
    messages_per_poll: int = SQS_MAX_ENTRIES
    wait_seconds: int = 5
    hide_seconds: int = 300
    poll_seconds: float = 60.0

    @classmethod
    def sqs(
        cls,
        url: str,
        *,
        region: str | None = None,
        endpoint_url: str | None = None,
        login: Credentials | None = None,
    ) -> Queue:
        return cls(url, partial(SqsClient, region, endpoint_url, login))

    def deliveries(self, spark: SparkSession, num_pollers: int = 8) -> DataFrame:
        """Return an unbounded stream of `Delivery` rows, polled by `num_pollers` tasks.

        Re-evaluating a micro-batch polls the queue again, so only an `Inbox` should consume this stream.
        """
        ship_package_with_tasks(__name__)
        rate_df = (
            spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=num_pollers, numPartitions=num_pollers)
            .load()
        )
        return rate_df.mapInArrow(self._poll, from_arrow_schema(_DELIVERY_SCHEMA))

    def delete(self, deliveries_df: DataFrame) -> int:
        """Delete messages from the queue by `receipt` handle and return the number of receipts processed."""
        ship_package_with_tasks(__name__)
        counts_df = deliveries_df.select("receipt").mapInArrow(
            self._delete, "receipts bigint"
        )
        return counts_df.agg(F.sum("receipts")).first()[0] or 0

    def _poll(
        self, trigger_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for _ in trigger_batches:
            for deliveries in batched(self._receive(), _DELIVERIES_PER_BATCH):
                yield pa.record_batch(
                    list(zip(*deliveries, strict=True)), schema=_DELIVERY_SCHEMA
                )

    def _receive(self) -> Iterator[Delivery]:
        deadline = time.monotonic() + self.poll_seconds
        with closing(self.connect()) as client:
            while deliveries := client.receive(
                self.url, self.messages_per_poll, self.wait_seconds, self.hide_seconds
            ):
                yield from deliveries
                if time.monotonic() >= deadline:
                    break

    def _delete(
        self, receipt_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with closing(self.connect()) as client:
            for batch in receipt_batches:
                for receipts in batched(batch["receipt"].to_pylist(), SQS_MAX_ENTRIES):
                    client.delete(self.url, receipts)
                yield pa.record_batch({"receipts": [batch.num_rows]})
