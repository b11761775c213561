"""Shared test data builders and assertion helpers."""

from __future__ import annotations

import csv
import io
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from os.path import commonprefix
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daytally.feed import ENTITIES, FIELDS, Feed
from daytally.functions.dates import file_name
from daytally.operators.skew import MIN_HOT_ROWS_SETTING
from daytally.sinks.clients import Delivery
from daytally.sources.tables import SCHEMAS
from daytally.storage.folder import Folder

DAY = date(2024, 2, 28)

# Force small inputs through the large-data code paths: salted keys, shuffle joins and multiple partitions.
LARGE_DATA_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

# A batch with duplicate customers and orders, an order without items, a customer without orders, an unknown
# and a blank customer, orphan items sharing a key, and negative prices. All customer data is synthetic.
EDGE_BATCH = {
    "customers": """id,first_name,last_name,customer_reference,status
1,Ada,Old,c1,Active
2,Ada,New,c1,Active
3,Bo,Two,c2,Inactive
4,Cy,Three,c3,Active
5,Di,Four,c4,Active
""",
    "orders": """id,customer_reference,order_status,order_reference,order_timestamp
1,c1,Delivered,o1,1700000001
2,c1,Cancelled,o2,1700000002
3,c2,Delivered,o3,1700000003
4,c1,Delivered,o3,1700000004
5,c3,Delivered,o4,1700000005
6,c9,Delivered,o5,1700000006
7,,Delivered,o6,1700000007
""",
    "items": """id,order_reference,item_name,quantity,total_price
1,o1,A,2,10.00
2,o1,B,1,-2.50
3,o3,C,1,4.00
4,o5,D,1,7.00
5,o6,E,1,1.25
6,o9,F,1,3.00
7,o9,G,1,-1.00
""",
}


def day(offset: int) -> date:
    return DAY + timedelta(offset)


def make_timestamp(hours: float) -> datetime:
    """Return the UTC timestamp `hours` after the start of `DAY`."""
    return datetime(DAY.year, DAY.month, DAY.day, tzinfo=timezone.utc) + timedelta(
        hours=hours
    )


def edge_batch_with_item(line: str) -> dict[str, str]:
    """Return a copy of `EDGE_BATCH` with `line` appended to its items CSV."""
    return {**EDGE_BATCH, "items": EDGE_BATCH["items"] + line + "\n"}


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow so that actions do not need a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_feed_rows(
    batches: Mapping[date, Mapping[str, str]], entity: str
) -> list[tuple]:
    """Build one entity's table rows from CSV text keyed by batch date and entity. Missing columns are null."""
    csv_by_date = {
        batch_date: batch.get(entity, "") for batch_date, batch in batches.items()
    }
    records = [
        (batch_date, row)
        for batch_date, text in csv_by_date.items()
        for row in csv.DictReader(io.StringIO(text))
    ]
    return [
        (row_id, batch_date, *map(row.get, FIELDS[entity]))
        for row_id, (batch_date, row) in enumerate(records, start=1)
    ]


def make_feed(spark: SparkSession, batches: Mapping[date, Mapping[str, str]]) -> Feed:
    return Feed.of(
        {
            name: make_df(
                spark, SCHEMAS[f"daily_{name}"], make_feed_rows(batches, name)
            )
            for name in ENTITIES
        }
    )


def write_batch(
    folder: Path, batch_date: date, batch: Mapping[str, str | bytes]
) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for entity, content in batch.items():
        (folder / file_name(entity, batch_date)).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )


def append_part_file(folder: Path, table: str, rows: Iterable[tuple]) -> None:
    """Append rows to a table as a new Parquet part file, simulating a loader or streaming producer."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(","))
    )
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows, optionally projected to `columns`, into a multiset that ignores order and counts duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def to_money(amount: str | int) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.01"))


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings, capped at 2."""
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return (
        0
        if left == right
        else 1 if left[1:] == right[1:] or left[1:] == right or left == right[1:] else 2
    )


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = folder / f"{table}.parquet"
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: Path) -> int:
    """Assert `df` matches the SQL result by column name (floats to 12 significant digits) and return the row count."""
    actual = df.toArrow()
    expected = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert sorted(actual.column_names) == sorted(expected.column_names)
    actual_rows = _to_normalized_multiset(actual)
    expected_rows = _to_normalized_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{sorted(actual.column_names)}\nsurplus {extra[:3]}\nlacking {missing[:3]}"
    return actual.num_rows


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_or_written_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run an action and return the number of rows its jobs shuffled or wrote."""
    return sum(
        stage.shuffleWriteRecords() + stage.outputRecords()
        for stage in collect_stage_metrics(spark, action)
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the stage metrics that the status tracker retains for it."""
    sc = spark.sparkContext

    def run_marker_stage() -> int:
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        spark.range(1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            sc.statusTracker()
            .getJobInfo(*sc.statusTracker().getJobIdsForGroup(job_group))
            .stageIds[0]
        )

    start_stage_id = run_marker_stage()
    action()
    # The status tracker evicts skipped stages first.
    retained_stage_ids = filter(
        sc.statusTracker().getStageInfo, range(start_stage_id + 1, run_marker_stage())
    )
    return list(map(sc._jsc.sc().statusStore().lastStageAttempt, retained_stage_ids))


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class FolderQueue:
    """A file-backed fake queue. Each message is a file whose suffix records its state: waiting, hidden or deleted."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder

    def send(self, destination, messages):
        for message in messages:
            (self.folder / f"{uuid.uuid4().hex}.waiting").write_text(message.payload)

    def receive(self, queue, max_messages, wait_seconds, visibility_timeout):
        assert (max_messages, wait_seconds, visibility_timeout) == (10, 5, 300)
        deliveries = []
        for path in self.folder.glob("*.waiting"):
            try:
                in_flight = path.rename(path.with_suffix(".hidden"))
            except FileNotFoundError:
                continue
            deliveries.append(
                Delivery(
                    path.stem,
                    make_timestamp(0),
                    in_flight.read_text(),
                    in_flight.name,
                    f"sent as {path.stem}",
                )
            )
            if len(deliveries) == max_messages:
                break
        return deliveries

    def delete(self, queue, receipts):
        for receipt in receipts:
            (self.folder / receipt).rename(
                (self.folder / receipt).with_suffix(".deleted")
            )

    def close(self):
        pass


def simulate_executor_loss(spark: SparkSession) -> None:
    """Unregister all shuffle output and drop all cached blocks, as Spark does when an executor is lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


class PowerCut(Exception):
    pass


@contextmanager
def power_cut(table: str) -> Iterator[None]:
    """Simulate a crash between writing a table's data and its manifest. `table` is the table's directory name."""
    original_add = Folder.add

    def add_or_fail(folder: Folder, name: str, content: bytes) -> None:
        if folder.address().endswith(f"/{table}/manifests/"):
            raise PowerCut
        original_add(folder, name, content)

    with patch.object(Folder, "add", add_or_fail):
        yield


def _to_normalized_multiset(table: pa.Table) -> Counter:
    def normalize(value):
        if isinstance(value, float):
            return f"{value + 0.0:.12g}"
        return repr(value) if isinstance(value, list) else value

    return Counter(
        zip(
            *(
                map(normalize, table[name].to_pylist())
                for name in sorted(table.column_names)
            ),
            strict=True,
        )
    )
