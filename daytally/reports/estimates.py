"""Approximate feed statistics that use mergeable sketches to avoid shuffling the underlying rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.feed import Feed
from daytally.functions.text import null_to_empty, empty_to_null
from daytally.operators.keyed import count_per_key, unmatched_keys
from daytally.operators.reshape import union_by_name
from daytally.plans.books import aggregate_items

# 2^14 registers give a standard error of about 0.8% in at most 16 KiB.
_HLL_PRECISION_BITS = 14
# The relative rank error is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2_000
# The frequent-items sketch overestimates a count by at most 3.5 * total rows / _MAX_TRACKED_VALUES.
_MAX_TRACKED_VALUES = 10_000
_MERGE_TASKS = 256


def estimate_distinct_counts(orders: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct customers and orders per day, trailing week and to date.

    Sketches are built once per day, so the windows only merge one row per day.
    """
    daily_sketches = orders.groupBy("batch_date").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(
            empty_to_null("customer_reference"), _HLL_PRECISION_BITS
        ).alias("customers"),
        F.hll_sketch_agg(empty_to_null("order_reference"), _HLL_PRECISION_BITS).alias(
            "orders"
        ),
    )
    date_window = Window.orderBy("day_no")
    spans = []
    for name, start in (
        ("day", 0),
        ("week", -6),
        ("to_date", Window.unboundedPreceding),
    ):
        span_window = date_window.rangeBetween(start, Window.currentRow)
        spans.append(
            F.struct(
                F.lit(name).alias("span"),
                F.sum("rows").over(span_window).alias("row_count"),
                F.hll_sketch_estimate(
                    F.hll_union_agg("customers").over(span_window)
                ).alias("customer_count"),
                F.hll_sketch_estimate(
                    F.hll_union_agg("orders").over(span_window)
                ).alias("order_count"),
            )
        )
    merged = daily_sketches.withColumn("day_no", F.unix_date("batch_date")).select(
        "batch_date", F.array(*spans).alias("spans")
    )
    return merged.select("batch_date", F.inline("spans"))


def estimate_order_value_percentiles(
    feed: Feed, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of each day's order values. Every estimate is an actual order value."""
    keyed_items = feed.items.filter(F.col("order_reference") != "")
    order_totals = aggregate_items(keyed_items, feed.order_key).select(
        "batch_date", "total_price", F.col("total_price").cast("double").alias("rough")
    )
    fractions = [percentile / 100 for percentile in percentiles]
    daily_percentiles = order_totals.groupBy("batch_date").agg(
        F.count("*").alias("order_count"),
        F.percentile_approx("rough", fractions, _PERCENTILE_ACCURACY).alias("rough"),
    )
    estimates = daily_percentiles.withColumn(
        "percentile", F.lit(list(percentiles))
    ).select("batch_date", "order_count", F.inline(F.arrays_zip("percentile", "rough")))
    # The sketch uses doubles, which lose cents on very large orders. Join the few estimates back for exact values.
    return (
        order_totals.join(F.broadcast(estimates), ["batch_date", "rough"])
        .groupBy("batch_date", "percentile", "order_count")
        .agg(F.min("total_price").alias("order_value"))
    )


def find_heavy_hitters(feed: Feed, min_share: float = 0.0015) -> DataFrame:
    """Find customers, orders and item names whose estimated share of their table's rows exceeds `min_share`."""
    sources = (
        (feed.orders, ["customer_reference"]),
        (feed.items, ["order_reference", "item_name"]),
    )
    cells = union_by_name(
        df.unpivot([], columns, "column_name", "value") for df, columns in sources
    )
    # Merge sketches in two stages so that no single task receives the sketches of every scan task.
    merge_bucket = F.pmod(F.spark_partition_id(), _MERGE_TASKS)
    partial_sketches = (
        cells.select(
            "column_name",
            null_to_empty("value").alias("value"),
            merge_bucket.alias("lane"),
        )
        .groupBy("column_name", "lane")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES})").alias(
                "sketch"
            ),
        )
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("table_rows"),
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES})").alias("sketch"),
    )
    top_k = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_VALUES})")
    ).alias("value", "estimated_rows")
    estimates = merged_sketches.select("column_name", top_k, "table_rows")
    return estimates.filter(F.col("estimated_rows") > min_share * F.col("table_rows"))


def find_orphan_references(feed: Feed) -> DataFrame:
    """Return the order references that have items but no order, with their `item_rows` count.

    The result is exact. For speed, only key columns are read and both sides are aggregated before the shuffle.
    """
    key = feed.order_key
    orphans = unmatched_keys(
        count_per_key(feed.items, key, "item_rows"),
        feed.orders.select(*key).distinct(),
        key,
    )
    return orphans.select(*feed.batch, "order_reference", "item_rows")
