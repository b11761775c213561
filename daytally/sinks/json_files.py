"""Write results as JSON files partitioned by day."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.json_text import encode
from daytally.operators.keyed import distinct_days
from daytally.operators.reshape import union_by_name
from daytally.operators.sequence import paginate_numbered_rows
from daytally.plans.messages import (
    ARRAY_LAYOUT,
    ERROR,
    MESSAGE_COLUMNS,
    SUMMARY,
    MessageLayout,
    to_typed_messages,
)
from daytally.session import materialize, run_concurrently
from daytally.storage.table import Table

_OUTPUTS = {SUMMARY: "summaries", ERROR: "errors"}


class JsonResults:
    """JSON Lines sink for `<root>/summaries` and `<root>/errors`. Null fields are included in the output."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: MessageLayout,
        labels: Mapping[str, str] | None = None,
        rebalance: bool = True,
    ) -> None:
        """`labels` gives the names and types of extra columns to include in each record, such as a shop's bucket."""
        self._spark = spark
        self._layout = layout
        self._labels = {"batch_date": "date", **(labels or {})}
        label_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in self._labels.items()
        )
        self.tables = {
            message_type: Table(
                spark,
                f"{root}/{name}",
                f"{label_schema}, {layout.schema(message_type)}",
                by_day="batch_date",
                file_format="json",
                rebalance=rebalance,
            )
            for message_type, name in _OUTPUTS.items()
        }

    def write(self, messages: DataFrame, days: Sequence[date] | None = None) -> None:
        """Overwrite both outputs, or only the partitions for `days` if given."""
        writes = []
        for message_type, table in self.tables.items():
            df = messages.filter(F.col("type") == message_type)
            writes.append(
                partial(
                    table.replace,
                    df.select(*self._labels, *self._layout.fields(message_type)),
                    days,
                )
            )
        run_concurrently(self._spark, *writes)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read both outputs back into a single DataFrame of messages."""
        days = None if days is None else list(days)
        outputs = (
            to_typed_messages(
                table.read(days).withColumnsRenamed(
                    dict(self._layout.of_type(message_type))
                ),
                message_type,
            )
            for message_type, table in self.tables.items()
        )
        return union_by_name(outputs).select(*self._labels, *MESSAGE_COLUMNS)


class JsonArrays:
    """Sink for `<root>/summaries` and `<root>/errors`, with one JSON array of up to `page_size` records per line."""

    def __init__(self, spark: SparkSession, root: str, page_size: int) -> None:
        if page_size < 1:
            raise ValueError("A page must hold at least one row.")
        self._spark = spark
        self._root = root
        self._page_size = page_size

    def write(self, messages: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the partitions for `days` with messages ordered by `seq`. Empty days are written as '[]'."""
        writes = (
            partial(self._write, messages.filter(F.col("type") == kind), kind, days)
            for kind in _OUTPUTS
        )
        run_concurrently(self._spark, *writes)

    def paged(self, messages: DataFrame) -> DataFrame:
        """Add `entry_no`, each message's position within its day and type, and the corresponding `page_no`."""
        min_seq_df = messages.groupBy("batch_date", "type").agg(
            F.min("seq").alias("first_seq")
        )
        joined_df = messages.join(F.broadcast(min_seq_df), ["batch_date", "type"])
        page_no = F.expr(f"(seq - first_seq) div {self._page_size} + 1")
        return joined_df.withColumns(
            {"entry_no": F.expr("seq - first_seq + 1"), "page_no": page_no}
        ).drop("first_seq")

    def _write(
        self, messages: DataFrame, message_type: str, days: Sequence[date]
    ) -> None:
        entry = F.struct(*ARRAY_LAYOUT.fields(message_type))
        pages = paginate_numbered_rows(
            self.paged(messages), ["batch_date"], "entry_no", entry, self._page_size
        )
        encoded_pages = pages.select(
            "batch_date", "page_no", encode(F.col("page")).alias("json_text")
        )
        batch_date = F.explode(F.lit(list(days))).alias("batch_date")
        first_pages = self._spark.range(1, 2).select(
            batch_date, F.col("id").alias("page_no")
        )
        all_pages = encoded_pages.join(
            first_pages, ["batch_date", "page_no"], "full"
        ).fillna("[]", "json_text")
        write_json_arrays(
            materialize(all_pages), f"{self._root}/{_OUTPUTS[message_type]}"
        )


def write_json_arrays(pages: DataFrame, root: str) -> Table:
    """Overwrite each day in `pages` with its `json_text`: one array per line, in page order across part files.

    `pages` is evaluated more than once, so materialize it first if it is expensive to compute.
    """
    schema = "batch_date date, value string"
    table = Table(
        pages.sparkSession,
        root,
        schema,
        by_day="batch_date",
        file_format="text",
        rebalance=False,
    )
    sorted_df = pages.orderBy("batch_date", "page_no").select(
        "batch_date", F.col("json_text").alias("value")
    )
    table.replace(sorted_df, distinct_days(pages))
    return table
