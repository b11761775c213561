"""Skew-aware joins that distribute hot keys across tasks by salting.

A point-of-sale order, a walk-in account or the empty reference can account for a third of a table.
Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from a
shuffle. That is not the case when one was just aggregated on the join key, as lookup tables are, so
this module salts hot keys explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField

from daytally.operators.keyed import count_per_key
from daytally.operators.reshape import union_by_name
from daytally.session import fits_broadcast, is_small, materialize

MIN_HOT_ROWS_SETTING = "spark.daytally.skew.minHotRows"
DEFAULT_MIN_HOT_ROWS = 20_000

_SAMPLES_PER_HOT_KEY = 200
_SALT_BUCKETS_PER_PARTITION = 8
_SALTING_THRESHOLD_BYTES = 4 * 2**20


@dataclass(frozen=True)
class HotKeys:
    """Key values that are too frequent for one task.

    `table` has one row per hot key: the `_key` struct and `_slices`, its number of salt buckets.
    """

    table: DataFrame | None

    def __bool__(self) -> bool:
        return self.table is not None

    def with_slices(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col` with the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        join_conditions = [
            F.col(key).eqNullSafe(F.col("_key")[key])
            for key in self.table.schema["_key"].dataType.names
        ]
        joined_df = df.join(F.broadcast(self.table), join_conditions, "left")
        return joined_df.select(
            *df.columns, F.coalesce("_slices", F.lit(1)).alias(output_col)
        )


NO_HOT_KEYS = HotKeys(None)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys that would fill more than half of an average shuffle partition on their own.

    Runs one job on a sample of the key columns. The number of hot keys is at most twice the number of
    partitions, regardless of the size of `df`. Hot keys only affect how rows are partitioned, never
    the query results.
    """
    return find_hot_keys_per_key_set(df, keys)[0]


def find_hot_keys_per_key_set(df: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
    """Find hot keys for several sets of key columns in a single pass. See `find_hot_keys`."""
    keys_df = df.select(*dict.fromkeys(name for keys in key_sets for name in keys))
    if fits_broadcast(keys_df, _SALTING_THRESHOLD_BYTES):
        return [NO_HOT_KEYS] * len(key_sets)
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    min_rows = int(conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)

    sample_df = keys_df.sample(fraction=fraction, seed=0)
    sampled_keys = sample_df.select(
        *(F.struct(*keys).alias(f"key_{index}") for index, keys in enumerate(key_sets))
    )
    grouped = sampled_keys.groupingSets(
        [*([name] for name in sampled_keys.columns), []], *sampled_keys.columns
    )
    counts = grouped.agg(F.count("*").alias("draws")).where(
        F.col("draws") >= min_rows * fraction
    )
    top_counts = (
        counts.orderBy(F.desc("draws"))
        .limit(2 * num_partitions * len(key_sets) + 1)
        .collect()
    )

    # The largest count is the grand total.
    samples_per_partition = top_counts[0].draws / num_partitions if top_counts else 0

    def build_hot_keys(key_field: StructField) -> HotKeys:
        records = [
            {
                "_key": row[key_field.name].asDict(),
                "_slices": math.ceil(
                    _SALT_BUCKETS_PER_PARTITION * row.draws / samples_per_partition
                ),
            }
            for row in top_counts
            if row[key_field.name] and row.draws > samples_per_partition / 2
        ]
        schema = pa.schema(
            {"_key": to_arrow_type(key_field.dataType), "_slices": pa.int32()}
        )
        return HotKeys(
            df.sparkSession.createDataFrame(pa.Table.from_pylist(records, schema))
            if records
            else None
        )

    return [build_hot_keys(key_field) for key_field in sampled_keys.schema]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    left_id: str = "row_id",
    right_id: str | None = None,
    left_hot: HotKeys | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Return the same rows as `left.join(right, keys, how)`, salting hot keys to distribute them across tasks.

    Left rows with a hot key are assigned to salt buckets by a hash of `left_id`, and matching right rows are
    replicated to every bucket. The salt is deterministic, so task retries produce the same assignment.
    Falls back to a plain join if no key is hot, or if Spark estimates `right` is small enough to broadcast.

    Args:
        how: 'inner', 'left', 'full', 'left_semi' or 'left_anti'.
        left_id: a non-null column of `left` that is unique within each join key.
        right_id: the equivalent column of `right`. Set it if `right` can also have hot keys.
        left_hot: precomputed hot keys of `left`, for when they are cheaper to detect on its source table.
            For a full join, each of them must occur in `left`.
        condition: an additional join condition.
    """
    if how not in ("inner", "left", "full", "left_semi", "left_anti"):
        raise ValueError(f"Cannot spread a {how!r} join.")
    if right_id and how not in ("inner", "left"):
        raise ValueError(
            f"Cannot spread the right side of a {how!r} join; reduce it to one row per key."
        )
    if condition is not None and how == "full":
        raise ValueError("Cannot spread a full join that has a condition.")

    right_hot = NO_HOT_KEYS
    if how != "full" and fits_broadcast(right):
        left_hot = NO_HOT_KEYS
    else:
        left_hot = find_hot_keys(left, keys) if left_hot is None else left_hot
        right_hot = find_hot_keys(right, keys) if right_id else NO_HOT_KEYS

    left_cols, salt_cols = left.columns, []
    if left_hot:
        left, right = _salt_join_sides(
            left, right, left_hot, left_id, "_left_slice", "_right_copies"
        )
        salt_cols.append("_left_slice")
    if right_hot:
        right, left = _salt_join_sides(
            right, left, right_hot, right_id, "_right_slice", "_left_copies"
        )
        salt_cols.append("_right_slice")

    right_aliases = {name: f"_partner_{name}" for name in (*keys, *salt_cols)}
    key_conditions = [
        F.col(name) == F.col(alias) for name, alias in right_aliases.items()
    ]
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases),
        key_conditions if condition is None else [*key_conditions, condition],
        how,
    )

    # Outer joins keep replicas that are unmatched in their own salt bucket, even if the row matched in another.
    if how == "full":
        joined_df = joined_df.withColumns(
            {name: F.coalesce(name, right_aliases[name]) for name in keys}
        )
        if left_hot:
            joined_df = joined_df.where(
                F.isnotnull(left_id) | (F.col("_right_copies") == 1)
            )
    elif how == "left" and right_hot:
        is_unmatched_replica = F.isnull(right_id) & (F.col("_left_copies") > 1)
        unmatched_replicas = joined_df.where(is_unmatched_replica)
        joined_df = joined_df.where(~is_unmatched_replica)
        if condition is not None:
            # Only `condition` can leave all replicas of a row unmatched, in which case the row must be kept once.
            unmatched_counts = count_per_key(
                unmatched_replicas, [*left_cols, "_left_copies"], "_misses"
            )
            joined_df = union_by_name(
                [
                    joined_df,
                    unmatched_counts.where(
                        F.col("_misses") == F.col("_left_copies")
                    ).drop("_misses"),
                ]
            )
    return joined_df.drop(
        *salt_cols, *right_aliases.values(), "_left_copies", "_right_copies"
    )


def broadcast_if_small(
    df: DataFrame, max_rows: int = 100_000, max_bytes: int = 32 * 2**20
) -> DataFrame:
    """Hint the smaller side of a join for broadcast if it is within both limits, or for sort-merge otherwise.

    Overrides Spark's join strategy where its size estimates are unreliable: exploded rows and highly compressible
    duplicates look small enough to broadcast when they are not. The DataFrame is materialized, so it is
    computed only once and AQE can split the other side's skewed partitions in a shuffle join.
    """
    df = materialize(df)
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df.hint("merge")


def _salt_join_sides(
    skewed_df: DataFrame,
    other_df: DataFrame,
    hot_keys: HotKeys,
    id_col: str,
    salt_col: str,
    num_buckets_col: str,
) -> tuple[DataFrame, DataFrame]:
    num_buckets = F.col(num_buckets_col)
    return (
        hot_keys.with_slices(skewed_df, num_buckets_col)
        .withColumn(salt_col, F.pmod(F.xxhash64(id_col), num_buckets).cast("int"))
        .drop(num_buckets_col),
        hot_keys.with_slices(other_df, num_buckets_col).withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        ),
    )
