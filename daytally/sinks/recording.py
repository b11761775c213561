"""A fake broker client that logs its calls, for dry runs and audits."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daytally.sinks.clients import BrokerError, Delivery, Message
from daytally.storage.folder import Folder, resolve_arrow_filesystem

OUTAGE_MESSAGE = "The broker went down for a drill."

_ROWS_PER_FILE = 200_000
# Each connection buffers one row group at a time and flushes it once either limit is reached.
_ROWS_PER_ROW_GROUP = 5_000
_PAYLOAD_CHARS_PER_ROW_GROUP = 2**20
_CALLS_SCHEMA = pa.schema(
    {
        "connection": pa.string(),
        "call_no": pa.int64(),
        "called_at": pa.timestamp("us", tz="UTC"),
        "action": pa.string(),
        "destination": pa.string(),
        "message_id": pa.string(),
        "batch_date": pa.string(),
        "payload": pa.string(),
    }
)
_NULL_MESSAGE_FIELDS = (None, None, None)


class CallLog:
    """A log of every connection's broker calls, stored as Parquet files in a shared directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, root)
        self._folder.create()

    @property
    def connect(self) -> Callable[[], RecordingClient]:
        """A connection factory to pass to a transport or queue in place of the real one."""
        return partial(RecordingClient, self._folder.uri())

    def with_outage_on(self, day: date) -> Callable[[], RecordingClient]:
        """Like `connect`, but each connection simulates an outage right after logging its first send for `day`."""
        return partial(RecordingClient, self._folder.uri(), outage_on=day.isoformat())

    def calls(self) -> DataFrame:
        """Return one row per message per call. `action` is declare, declare_durable, send, delete or close."""
        calls = self._spark.read.schema(from_arrow_schema(_CALLS_SCHEMA)).parquet(
            self._folder.address()
        )
        return calls.withColumn("batch_date", F.col("batch_date").cast("date"))

    def messages(self) -> DataFrame:
        """Return one row per sent message. `times_sent` exceeds 1 if a retry or restart resent it."""
        # Partition by message ID alone to avoid a second shuffle when joining with the stored messages.
        sends = self.calls().where(F.col("action") == "send").repartition("message_id")
        return sends.groupBy("message_id", "batch_date", "destination", "payload").agg(
            F.count("*").alias("times_sent")
        )


class RecordingClient:
    """A fake `Sender` and `Receiver` that accepts all messages and never delivers any."""

    def __init__(self, uri: str, outage_on: str | None = None) -> None:
        self._outage_on = outage_on
        self._files, self._folder = resolve_arrow_filesystem(uri)
        self._connection = uuid.uuid4().hex
        self._call_no = 0
        self._rows: list[tuple] = []
        self._payload_characters = 0
        self._writer: pq.ParquetWriter | None = None
        self._file_name = ""
        self._rows_in_file = 0

    def declare(self, destination: str, durable: bool) -> None:
        self._record(
            "declare_durable" if durable else "declare",
            destination,
            [_NULL_MESSAGE_FIELDS],
        )

    def send(self, destination: str, messages: Sequence[Message]) -> None:
        self._record("send", destination, messages)
        if self._outage_on and any(
            message.batch_date == self._outage_on for message in messages
        ):
            raise BrokerError(OUTAGE_MESSAGE)

    def receive(
        self, queue: str, max_messages: int, wait_seconds: int, visibility_timeout: int
    ) -> list[Delivery]:
        return []

    def delete(self, queue: str, receipts: Sequence[str]) -> None:
        self._record("delete", queue, [(receipt, None, None) for receipt in receipts])

    def close(self) -> None:
        self._record("close", None, [_NULL_MESSAGE_FIELDS])
        self._write_row_group()
        self._finish_file()

    def _record(
        self, action: str, destination: str | None, messages: Sequence[tuple]
    ) -> None:
        if (
            len(self._rows) >= _ROWS_PER_ROW_GROUP
            or self._payload_characters >= _PAYLOAD_CHARS_PER_ROW_GROUP
        ):
            self._write_row_group()
        if self._rows_in_file >= _ROWS_PER_FILE:
            self._finish_file()
        self._call_no += 1
        call_fields = (
            self._connection,
            self._call_no,
            time.time_ns() // 1_000,
            action,
            destination,
        )
        self._rows.extend(call_fields + message for message in messages)
        self._payload_characters += sum(
            len(payload or "") for _, _, payload in messages
        )

    def _write_row_group(self) -> None:
        """Flush buffered rows. The file is hidden until complete, so executor loss never exposes a partial file."""
        if self._writer is None:
            self._file_name = f"{self._connection}-{self._call_no}.parquet"
            self._writer = pq.ParquetWriter(
                f"{self._folder}/_{self._file_name}",
                _CALLS_SCHEMA,
                filesystem=self._files,
            )
        self._writer.write_table(
            pa.table(list(zip(*self._rows, strict=True)), schema=_CALLS_SCHEMA)
        )
        self._rows_in_file += len(self._rows)
        self._rows, self._payload_characters = [], 0

    def _finish_file(self) -> None:
        self._writer.close()
        self._files.move(
            f"{self._folder}/_{self._file_name}", f"{self._folder}/{self._file_name}"
        )
        self._writer, self._rows_in_file = None, 0
