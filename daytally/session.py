"""Spark session setup, the shared checkpoint directory, and DataFrame caching and checkpointing helpers."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With an isolated class loader, every streaming query would recompile the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("daytally").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="daytally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/daytally/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    plan = df._jdf.queryExecution().logical()
    if plan.nodeName() == "LogicalRDD" and plan.rdd().isCheckpointed():
        return df
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def is_small(df: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """Return whether `df` is within the row and byte limits, using a single aggregation on the executors."""

    def estimate_bytes(column: Column, dtype: str) -> Column:
        is_variable_width = dtype.startswith(
            ("string", "binary", "array", "map", "struct")
        )
        return (
            F.coalesce(F.octet_length(column.cast("string")), F.lit(0)) + 8
            if is_variable_width
            else F.lit(8)
        )

    row_bytes = sum(
        (estimate_bytes(df[name], dtype) for name, dtype in df.dtypes),
        F.lit(0).cast("bigint"),
    )
    row_count, total_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return row_count <= max_rows and (total_bytes or 0) <= max_bytes


def fits_broadcast(df: DataFrame, max_bytes: float = math.inf) -> bool:
    """Whether Spark's own estimate of the size is within `spark.sql.autoBroadcastJoinThreshold` and `max_bytes`."""
    threshold = min(df.sparkSession._jconf.autoBroadcastJoinThreshold(), max_bytes)
    return (
        threshold >= 0
        and int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache the DataFrames for the duration of a `with` block. Lost partitions are recomputed from their lineage."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(frames):
            df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package_with_tasks(module_name: str) -> None:
    """Register the module's top-level package for pickling by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name.partition(".")[0]])
