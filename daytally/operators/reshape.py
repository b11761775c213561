"""Helpers to union, repeat and split rows, and to resolve overlapping column names in joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.text import null_to_empty


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repeat_rows(df: DataFrame, count_col: str, chunk_size: int = 10_000) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column.

    A single row may expand to billions, so it is first split into chunks that are distributed across tasks.
    The partition count is explicit because AQE would otherwise coalesce the still tiny partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = F.col(count_col).cast("bigint")
    chunks = df.filter(count > 0).withColumn(
        "_done", F.explode(F.sequence(F.lit(0), count - 1, F.lit(chunk_size)))
    )
    rows_in_chunk = F.least(count - F.col("_done"), F.lit(chunk_size)).cast("int")
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), rows_in_chunk)))
        .drop(count_col, "_done", "_copy")
    )


def is_blank(key: Column | str) -> Column:
    """Check whether a key is null or empty. Whitespace and literal strings such as 'null' are not blank."""
    return null_to_empty(key) == ""


def split_on_blank(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (non-blank key, blank key) DataFrames. Every row appears in exactly one of them."""
    return df.filter(~is_blank(key)), df.filter(is_blank(key))


def suffix_overlapping_columns(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> tuple[DataFrame, DataFrame]:
    """Add suffixes to the non-key columns present on both sides, so a join keeps both versions."""
    overlapping_cols = [
        name for name in left.columns if name in right.columns and name not in keys
    ]
    return (
        left.withColumnsRenamed(
            {name: name + suffixes[0] for name in overlapping_cols}
        ),
        right.withColumnsRenamed(
            {name: name + suffixes[1] for name in overlapping_cols}
        ),
    )


def prefer_right(
    joined_df: DataFrame, matched: Column, suffixes: tuple[str, str] = ("_x", "_y")
) -> DataFrame:
    """Merge column pairs from `suffix_overlapping_columns`, taking the right value where `matched`, even if null."""
    left_suffix, right_suffix = suffixes
    base_names = [
        name.removesuffix(left_suffix)
        for name in joined_df.columns
        if name.endswith(left_suffix)
    ]
    base_names = [
        name for name in base_names if name + right_suffix in joined_df.columns
    ]
    merged_cols = {
        name: F.when(matched, F.col(name + right_suffix)).otherwise(
            F.col(name + left_suffix)
        )
        for name in base_names
    }
    return joined_df.withColumns(merged_cols).drop(
        *(name + suffix for name in base_names for suffix in suffixes)
    )
