"""Row numbering, running totals and pagination for groups that are too large for one task.

A window function sorts an entire group, such as a day, in a single task. These operators range-partition
each group instead, number each range locally, and offset it by the size of the preceding ranges.
Group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.operators.reshape import union_by_name
from daytally.operators.skew import broadcast_if_small, find_hot_keys
from daytally.session import materialize


def add_row_numbers_across_runs(
    rows: DataFrame,
    groups: Sequence[str],
    run_cols: Sequence[str],
    counter_col: str,
    name: str,
) -> DataFrame:
    """Add 1-based row numbers per group, given a `counter_col` that is consecutive within each ordered run.

    `rows` is read twice, so it must be materialized if the runs or counters are non-deterministic.
    """
    run_stats = rows.groupBy(*groups, *run_cols).agg(
        F.count("*").alias("_size"), F.min(counter_col).alias("_first")
    )
    offsets = run_stats.select(
        *groups,
        *run_cols,
        (_sum_preceding("_size", groups, run_cols) - F.col("_first") + 1).alias(
            "_shift"
        ),
    )
    joined_df = rows.join(broadcast_if_small(offsets), [*groups, *run_cols])
    return joined_df.select(
        *rows.columns, (F.col(counter_col) + F.col("_shift")).alias(name)
    )


def number_large_groups(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add 1-based row numbers per group by `order`, range-partitioning every group. Intended for whole days."""
    sorted_df = _partition_by_range(rows, groups, order).sortWithinPartitions(
        *groups, *order
    )
    indexed_df = materialize(
        sorted_df.withColumn("_counter", F.monotonically_increasing_id())
    )
    return add_row_numbers_across_runs(
        indexed_df, groups, ["_range"], "_counter", name
    ).drop("_range", "_counter")


def number_rows(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add 1-based row numbers per group by `order`, range-partitioning only the groups with hot keys."""
    return union_by_name(_number_rows_by_group_size(rows, groups, order, name))


def running_total(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    value_col: str,
    cumulative_col: str,
    total_col: str = "overall",
) -> DataFrame:
    """Add the inclusive running sum of `value_col` as `cumulative_col` and its group total as `total_col`."""
    partitioned_df = materialize(_partition_by_range(rows, groups, order))
    range_totals = partitioned_df.groupBy(*groups, "_range").agg(
        F.sum(value_col).alias("_size")
    )
    offsets = range_totals.withColumns(
        {
            "_carried": _sum_preceding("_size", groups, ["_range"]),
            total_col: F.sum("_size").over(Window.partitionBy(*groups)),
        }
    )
    running_sum = (
        F.col("_carried")
        + _sum_preceding(value_col, [*groups, "_range"], order)
        + F.col(value_col)
    )
    return partitioned_df.join(offsets, [*groups, "_range"]).select(
        *rows.columns, running_sum.alias(cumulative_col), total_col
    )


def weighted_median_bounds(
    rows: DataFrame, groups: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return each group's exact weighted median bounds, `lower_middle` and `upper_middle`, ignoring nulls."""
    histogram = materialize(
        rows.filter(F.isnotnull(value_col))
        .groupBy(*groups, value_col)
        .agg(F.sum(weight_col).alias(weight_col))
    )
    cumulative_df = running_total(
        histogram, groups, [value_col], weight_col, "_so_far", "_overall"
    )
    midpoint_delta = 2 * F.col("_so_far") - F.col("_overall")
    return cumulative_df.groupBy(*groups).agg(
        F.min(F.when(midpoint_delta >= 0, F.col(value_col))).alias("lower_middle"),
        F.min(F.when(midpoint_delta > 0, F.col(value_col))).alias("upper_middle"),
    )


def paginate_numbered_rows(
    numbered_df: DataFrame,
    groups: Sequence[str],
    row_number_col: str,
    element: Column,
    page_size: int,
) -> DataFrame:
    """Collect numbered rows into pages: `groups`, a 1-based `page_no`, and `page`, an ordered array of `element`."""
    if page_size < 1:
        raise ValueError("A page must hold at least one row.")
    page_no = F.expr(f"(`{row_number_col}` - 1) div {page_size} + 1").alias("page_no")
    entries = F.sort_array(
        F.collect_list(F.struct(row_number_col, element.alias("element")))
    )
    return numbered_df.groupBy(*groups, page_no).agg(entries["element"].alias("page"))


def collect_pages(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    element: Column,
    page_size: int,
) -> DataFrame:
    """Paginate each group's rows, sorted by `order`. See `paginate_numbered_rows` for the output columns."""
    numbered_dfs = _number_rows_by_group_size(rows, groups, order, "_number")
    # Paginate before the union, which would hide from the optimizer that the small groups are already co-located.
    return union_by_name(
        paginate_numbered_rows(df, groups, "_number", element, page_size)
        for df in numbered_dfs
    )


def _number_rows_by_group_size(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str], name: str
) -> list[DataFrame]:
    row_number = (
        F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("bigint")
    )
    hot_keys = find_hot_keys(rows, groups)
    if not hot_keys:
        return [rows.withColumn(name, row_number)]
    tagged_df = hot_keys.with_slices(rows, "_parts")
    small_groups, large_groups = (
        tagged_df.filter(predicate).drop("_parts")
        for predicate in ("_parts = 1", "_parts > 1")
    )
    return [
        small_groups.withColumn(name, row_number),
        number_large_groups(large_groups, groups, order, name),
    ]


def _partition_by_range(
    rows: DataFrame, groups: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition the rows. Every action resamples the bounds, so materialize the result before reusing it."""
    return rows.repartitionByRange(*groups, *order).withColumn(
        "_range", F.spark_partition_id()
    )


def _sum_preceding(
    value_col: str, groups: Sequence[str], order: Sequence[str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(preceding_window), F.lit(0))
