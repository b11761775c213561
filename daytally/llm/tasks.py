"""Utilities for running numpy code in Spark tasks with bounded memory.

A task holds several Arrow batches off-heap at once, so the first operator to run in a session caps the batch size
at 16 MB, unless `spark.sql.execution.arrow.maxBytesPerBatch` is already set.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.arrays import chunk_by_size
from daytally.llm.columns import hash_partition_id, sanitize_text
from daytally.session import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Slice size that keeps the derived arrays in the CPU cache.
SMALL_SLICE_BYTES = 2**18

_SUM_BLOCKS = 2048
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SMALL_SLICE_BYTES
) -> Batches:
    """Split batches into slices with at most `max_bytes` in the `text` column. An oversized row gets its own slice."""
    for batch in batches:
        for start, stop in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def once_per_worker[T](factory: Callable[[], T]) -> Callable[[], T]:
    """Broadcast `factory` with its closure, and return a getter that lazily builds its result inside tasks.

    Each Python worker builds the result once and reuses it across tasks, so the result may hold a cache.
    """
    spark = SparkSession.active()
    spark.conf.set(_BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, "16m"))
    broadcast_state = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> T:
        state = broadcast_state.value
        if "result" not in state:
            _release_memory()
            state["result"] = cloudpickle.loads(state["recipe"])()
        return state["result"]

    return get_or_create


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply `func` to slices of a text column as an Arrow UDF, broadcasting it with any model it references."""
    get_func = once_per_worker(lambda: func)

    @F.arrow_udf(result_type)
    def apply_to_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                get_func()(batch["text"])
                for batch in text_slices([pa.record_batch({"text": texts})])
            ]
        )

    return apply_to_texts(sanitize_text(text))


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    num_groups: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each of approximately `num_groups` groups. The caller must bound the group size.

    The partition count is set explicitly because adaptive query execution (AQE) would coalesce partitions by
    data size rather than compute cost.
    """
    num_partitions = max(
        1,
        min(
            2 * num_groups,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
    )
    return (
        df.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(lambda group: func(group), schema)
    )


def sum_over_partitions(
    df: DataFrame, partial_sum: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Return the element-wise sum of the `size`-element arrays that `partial_sum` computes for each partition.

    The arrays are split into blocks and summed on the executors, so the driver collects only one array's worth
    of data.
    """
    block_size = math.ceil(size / _SUM_BLOCKS)
    schema = "block int, dtype string, numbers binary"

    def serialize_blocks(blocks: dict[int, np.ndarray]) -> Batches:
        if blocks:
            dtypes, buffers = zip(
                *((block.dtype.str, block.tobytes()) for block in blocks.values())
            )
            yield pa.record_batch(
                {
                    "block": pa.array(list(blocks), pa.int32()),
                    "dtype": dtypes,
                    "numbers": buffers,
                }
            )

    def sum_by_block(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, dtype, buffer in zip(*batch.to_pydict().values()):
                sums[block_id] = sums.get(block_id, 0) + np.frombuffer(
                    buffer, dtype
                ).astype(np.float64)
        return sums

    def compute_partial_blocks(batches: Batches) -> Batches:
        blocks = np.split(
            partial_sum(batches).ravel(), range(block_size, size, block_size)
        )
        yield from serialize_blocks(
            {block_id: block for block_id, block in enumerate(blocks) if block.any()}
        )

    def reduce_blocks(batches: Batches) -> Batches:
        yield from serialize_blocks(sum_by_block(batches))

    block_sums_df = (
        df.mapInArrow(compute_partial_blocks, schema)
        .repartition("block")
        .mapInArrow(reduce_blocks, schema)
    )
    total = np.zeros(size)
    for block_id, block in sum_by_block(block_sums_df.toArrow().to_batches()).items():
        total[block_id * block_size : (block_id + 1) * block_size] = block
    return total


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int | None = None
) -> DataFrame:
    """Sample at most `max_rows` out of `total_rows` rows deterministically, using a hash of `key`."""
    total_rows = df.count() if total_rows is None else total_rows
    if total_rows <= max_rows:
        return df
    hash_bucket = hash_partition_id(total_rows, key, F.lit("sample"))
    return df.filter(hash_bucket < max_rows).orderBy(hash_bucket, key).limit(max_rows)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to Parquet in the shared scratch directory and read it back. Unlike a checkpoint, it is compressed."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _release_memory() -> None:
    """Release memory that a reused worker's allocators would retain from the previous job's model and cache."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
