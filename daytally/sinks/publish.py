"""Publish messages from the executors, using one connection per task."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Iterator
from contextlib import closing
from datetime import date
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.plans.messages import ERROR, SUMMARY
from daytally.session import ship_package_with_tasks
from daytally.sinks.clients import Message
from daytally.sinks.transports import Transport

SendCounts = Counter[tuple[date, str]]

_ROWS_PER_SLICE = 100


def publish(messages: DataFrame, transport: Transport) -> SendCounts:
    """Send all summaries, then all errors, and return the counts per (day, message type).

    `messages` contains rows from an `Outbox`. Delivery is at least once: a retried task resends its rows
    with the same `message_id`, but they are counted only once.
    """
    ship_package_with_tasks(__name__)
    routed_df = transport.route(messages)
    counts: SendCounts = Counter()
    for message_type, destination in (
        (SUMMARY, transport.summary_destination),
        (ERROR, transport.error_destination),
    ):
        rows = routed_df.filter(F.col("type") == message_type)
        rows = rows.select(*(F.col(name).cast("string") for name in Message._fields))
        if transport.max_connections:
            rows = rows.coalesce(transport.max_connections)
        counts_df = rows.mapInArrow(
            partial(_send_partition, transport, destination),
            "batch_date string, sent bigint",
        )
        for day, count in (
            counts_df.groupBy(F.col("batch_date").cast("date")).sum("sent").collect()
        ):
            counts[day, message_type] = count
    return counts


def _send_partition(
    transport: Transport, destination: str, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch = next(rows, None)
    if batch is None:
        return
    with closing(transport.connect()) as client:
        if transport.declared:
            for name in dict.fromkeys(
                [transport.summary_destination, transport.error_destination]
            ):
                client.declare(name, transport.durable)
        while batch is not None:
            for messages in batched(_messages(batch), transport.messages_per_call):
                if transport.pause:
                    _wait_for_send_slot(transport.pause, transport.max_connections or 1)
                client.send(destination, messages)
            yield pa.record_batch(
                batch["batch_date"].value_counts().flatten(), ["batch_date", "sent"]
            )
            batch = next(rows, None)


def _messages(batch: pa.RecordBatch) -> Iterator[Message]:
    """Convert a batch to messages in slices, since Python strings can use four times the batch's memory."""
    for start in range(0, len(batch), _ROWS_PER_SLICE):
        columns = batch.slice(start, _ROWS_PER_SLICE).columns
        yield from map(
            Message, *(column.to_numpy(zero_copy_only=False) for column in columns)
        )


def _wait_for_send_slot(interval: float, num_senders: int) -> None:
    """Sleep until this task's next time slot. Wall-clock slots enforce a global rate limit without coordination."""
    time.sleep(interval)
    if num_senders > 1:
        time.sleep(
            (TaskContext.get().partitionId() * interval - time.time())
            % (num_senders * interval)
        )
