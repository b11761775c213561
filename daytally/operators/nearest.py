"""Backward and forward as-of lookup by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_missing_with_nearest_rows(
    expected_df: DataFrame, actual_df: DataFrame, key: str, date_col: str = "batch_date"
) -> DataFrame:
    """Return the rows of `expected_df` with no same-day match in `actual_df`, along with their nearest matches.

    Adds `before` and `after`: the key's row in `actual_df`, excluding the key column, from the closest
    earlier and later date, or null if there is none. Both inputs must be unique by key and date, so each
    window partition is bounded by the number of dates and no cross join between dates is needed.
    """
    lookup_df = actual_df.select(
        date_col,
        key,
        F.struct(*(name for name in actual_df.columns if name != key)).alias("_seen"),
    )
    timeline = expected_df.join(lookup_df, [date_col, key], "full")
    window = Window.partitionBy(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_seen = F.last("_seen", ignorenulls=True)
    neighbours = {
        "before": last_seen.over(window.orderBy(date_col)),
        "after": last_seen.over(window.orderBy(F.desc(date_col))),
    }
    return (
        timeline.withColumns(neighbours).filter(F.col("_seen").isNull()).drop("_seen")
    )
