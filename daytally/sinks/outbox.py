"""Persist messages before sending them, so that publishing can resume without recomputation."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.plans.messages import MESSAGE_COLUMNS, MessageLayout
from daytally.sinks.publish import SendCounts, publish
from daytally.sinks.transports import Transport
from daytally.storage.table import CommitMetadata, Table

DAYS_PER_CHUNK = 31

_COLUMNS = {
    "batch_date": "date",
    "message_id": "string",
    "seq": "bigint",
    **MESSAGE_COLUMNS,
    "record": "string",
}
_STORED, _SENT = "stored", "sent"
# Sending is much slower than reading, so keep files small enough to spread a large day across many tasks.
_MESSAGES_PER_FILE = 100_000


def generate_message_ids() -> Column:
    """Generate message IDs as a random per-day prefix plus `/<seq>`. `seq` must be unique within each day.

    Unlike per-message random IDs, these compress very well in files and shuffles.
    """
    random_prefix = F.lit(str(uuid.uuid4())[:-8])
    return F.concat(
        random_prefix,
        F.date_format("batch_date", "yyyyMMdd"),
        F.lit("/"),
        F.col("seq").cast("string"),
    )


class Outbox:
    """Stores messages and their serialized JSON by day, and tracks which days have been sent."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())
        self._table = Table(
            spark,
            root,
            schema,
            by_day="batch_date",
            rebalance=False,
            rows_per_file=_MESSAGES_PER_FILE,
        )

    def store(
        self,
        messages: DataFrame,
        days: Sequence[date],
        layout: MessageLayout,
        message_id: Column | None = None,
        metadata: CommitMetadata | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the messages for `days` and mark those days as unsent.

        `message_id` defaults to a UUID, followed by `/<seq>` if the message has a sequence number. Identical errors
        can legitimately repeat, so consumers need this ID to distinguish a redelivery from a second error.

        Disable `rebalance` if the messages are already clustered by day in evenly sized partitions.
        """
        if message_id is None:
            message_id = F.concat_ws(
                "/", F.expr("uuid()"), *{"seq"}.intersection(messages.columns)
            )
        # Generate IDs after the last shuffle; otherwise a retried task could assign the same ID to a different row.
        balanced_df = (
            messages.hint("rebalance", "batch_date") if rebalance else messages
        )
        outbox_df = balanced_df.withColumns(
            {"message_id": message_id, "record": layout.encode()}
        )
        self._table.replace(
            outbox_df,
            days,
            {day.isoformat(): _STORED for day in days} | dict(metadata or {}),
        )

    def notes(self) -> CommitMetadata:
        """Return the commit metadata stored with the messages."""
        return self._table.notes()

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        return self._table.read(days)

    def unsent_days(self) -> list[date]:
        return sorted(
            date.fromisoformat(day)
            for day, status in self._table.notes().items()
            if status == _STORED
        )

    def publish(
        self,
        transport: Transport,
        days: Sequence[date] | None = None,
        days_per_step: int = DAYS_PER_CHUNK,
    ) -> SendCounts:
        """Publish the unsent days, oldest first, optionally restricted to `days`.

        Days are published in chunks of `days_per_step` and marked as sent only after the whole chunk succeeds.
        A restart resends at most one chunk.
        """
        pending_days = [
            day for day in self.unsent_days() if days is None or day in days
        ]
        counts: SendCounts = Counter()
        for chunk in batched(pending_days, days_per_step):
            counts += publish(self.read(chunk), transport)
            if not transport.dry_run:
                self._table.annotate({day.isoformat(): _SENT for day in chunk})
        return counts
