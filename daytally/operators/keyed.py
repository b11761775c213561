"""Per-key reductions. Each uses partial aggregation to reduce hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.session import fits_broadcast, is_small


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Deduplicate on `keys`, keeping the entire first row according to `order_by`."""
    return _pick_per_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Deduplicate on `keys`, keeping the entire last row according to `order_by`."""
    return _pick_per_key(rows, keys, order_by, F.max_by)


def count_per_key(rows: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return the row count per key, including duplicates, in `count_col`."""
    return rows.groupBy(*keys).agg(F.count("*").alias(count_col))


def unmatched_keys(
    aggregated: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `aggregated` whose key is not in `existing`. Both must have one row per key.

    Uses an outer join and a filter because Spark pushes an anti join below the aggregate when it expects to
    broadcast `existing`. If that side then proves too large, all raw rows of a hot key are shuffled to one task.
    """
    flagged_keys = existing.select(*keys, F.lit(True).alias("_known"))
    return (
        aggregated.join(flagged_keys, list(keys), "left")
        .filter(F.isnull("_known"))
        .select(*aggregated.columns)
    )


def prefilter_by_keys(
    stored: DataFrame, lookup: DataFrame, keys: Sequence[str], max_keys: int = 1_000_000
) -> DataFrame:
    """Prefilter `stored` for a join with `lookup`, keeping at least the rows with a matching key.

    If the lookup keys are small enough to broadcast, non-matching rows are dropped in the scan stage.
    This avoids shuffling all stored data for a small load.
    """
    lookup_keys = lookup.select(*keys)
    if fits_broadcast(stored) or not is_small(lookup_keys, max_keys, 64 * 2**20):
        return stored
    return stored.join(F.broadcast(lookup_keys), list(keys), "left_semi")


def bloom_filter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], num_words: int = 2**20
) -> DataFrame:
    """Prefilter `rows` by the keys of `lookup` before an exact join. Key types must match on both sides.

    Broadcasts a Bloom filter of at most `num_words` 64-bit words, regardless of the key count. All matching rows
    are kept. The false positive rate is about 1% at five keys per word and increases with more keys.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based rank in `rank_col`.

    Spark applies the limit in every input partition before the shuffle, for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def distinct_days(rows: DataFrame, column: str = "batch_date") -> list[date]:
    """Collect a column's distinct dates in ascending order. The result scales with the date range, not the row count."""
    return sorted(day for (day,) in rows.select(column).distinct().collect())


def _pick_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    deduplicated = rows.groupBy(*keys).agg(agg_func(values, sort_key).alias("_picked"))
    return deduplicated.select(*keys, "_picked.*").select(*rows.columns)
