"""Tables maintained incrementally by merging daily batches as they arrive.

Merges are idempotent and independent of load order and grouping. Readers see a consistent snapshot from
before or after a merge, and an interrupted merge can simply be retried.

Each merge appends its pre-aggregated rows instead of rewriting the table (see `DeltaStore`).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.amounts import TOTAL_TYPE, total, sum_integers
from daytally.operators.keyed import prefilter_by_keys
from daytally.operators.reshape import union_by_name
from daytally.plans.period import (
    RECENCY_COLUMNS,
    LINE_FIELDS,
    normalize_line_items,
    aggregate_line_items,
)
from daytally.session import materialize
from daytally.storage.deltas import DeltaStore
from daytally.storage.table import Table


class CustomerTotals:
    """Cumulative order count, spend and active days per customer across all merged days."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        measures = (
            f"customer_reference string, order_count bigint, total_price {TOTAL_TYPE}"
        )
        self._daily = Table(
            spark, f"{root}/daily", f"batch_date date, {measures}", by_day="batch_date"
        )
        activity_columns = "active_days bigint, first_date date, last_date date"
        self.result = DeltaStore(
            Table(spark, f"{root}/totals", f"{measures}, {activity_columns}"),
            self._combine,
        )

    def read(self) -> DataFrame:
        return self.result.read()

    def merge(self, summaries: DataFrame, days: Sequence[date]) -> None:
        """Merge the daily customer summaries for `days`.

        New days are added to the running totals. Previously merged days are compared by checksum: unchanged
        days are skipped, while a changed day triggers a full recomputation from the stored daily rows.
        """
        self._daily.replace(summaries, days)
        merged = {
            date.fromisoformat(day): checksum
            for day, checksum in self.result.notes().items()
        }
        changed = {
            day: checksum
            for day, checksum in self._checksums(days).items()
            if merged.get(day) != checksum
        }
        if not changed:
            return
        is_correction = not merged.keys().isdisjoint(changed)
        if is_correction:
            changed = self._checksums([*merged, *changed])
        write = self.result.replace if is_correction else self.result.append
        write(
            self._single_days(list(changed)),
            {day.isoformat(): checksum for day, checksum in changed.items()},
        )

    @staticmethod
    def _combine(deltas_df: DataFrame) -> DataFrame:
        return deltas_df.groupBy("customer_reference").agg(
            F.sum("order_count").alias("order_count"),
            total("total_price").alias("total_price"),
            F.sum("active_days").alias("active_days"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )

    def _checksums(self, days: Sequence[date]) -> dict[date, int]:
        checksums = (
            self._daily.read(days)
            .groupBy("batch_date")
            .agg(F.bit_xor(F.xxhash64(*self._daily.columns)))
        )
        return dict.fromkeys(days, 0) | dict(checksums.collect())

    def _single_days(self, days: Sequence[date]) -> DataFrame:
        day = F.col("batch_date")
        return self._daily.read(days).withColumns(
            {"active_days": F.lit(1), "first_date": day, "last_date": day}
        )


class CustomerMaster:
    """The latest record for each customer, by batch date and then row id."""

    _DETAILS = ("id", "first_name", "last_name", "status")

    def __init__(self, spark: SparkSession, root: str) -> None:
        detail_columns = ", ".join(f"{name} string" for name in self._DETAILS)
        schema = f"customer_reference string, {detail_columns}, first_date date, last_date date, row_id bigint"
        self.result = DeltaStore(Table(spark, root, schema), self._combine)

    def read(self) -> DataFrame:
        return self.result.read().drop("row_id")

    def merge(self, customers: DataFrame) -> None:
        """Upsert customer rows. Each keeps its date and row id, so late-arriving data cannot overwrite newer rows."""
        day = F.col("batch_date")
        updates = customers.filter(F.col("customer_reference") != "").withColumns(
            {"first_date": day, "last_date": day}
        )
        self.result.append(updates)

    def _combine(self, deltas_df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("last_date", "row_id", *self._DETAILS)).alias("latest")
        merged_df = deltas_df.groupBy("customer_reference").agg(
            latest, F.min("first_date").alias("first_date")
        )
        return merged_df.select("customer_reference", "first_date", "latest.*")


class OrderBook:
    """The latest record for each order, with the count and total of its distinct line items across all days."""

    _HEAD = (*RECENCY_COLUMNS, "customer_reference", "order_status")

    def __init__(self, spark: SparkSession, root: str) -> None:
        line_columns = ", ".join(f"{name} string" for name in LINE_FIELDS)
        self._lines = Table(spark, f"{root}/lines", f"{line_columns}, merge_no bigint")
        schema = (
            "order_reference string, customer_reference string, order_status string, batch_date date, row_id bigint, "
            f"line_count bigint, total_price {TOTAL_TYPE}"
        )
        self.result = DeltaStore(Table(spark, f"{root}/book", schema), self._combine)

    def read(self) -> DataFrame:
        """Return the orders received so far. Orphan line items stay stored but hidden until their order arrives."""
        orders = self.result.read().filter(F.col("row_id").isNotNull())
        return orders.drop("row_id").withColumnRenamed("batch_date", "last_date")

    def merge(self, orders: DataFrame, items: DataFrame) -> None:
        """Merge the order and item rows of a `Feed`.

        New line items are stored with the current merge number and then aggregated into the order table. The
        number only advances when that table commits, so line items left by an interrupted merge are included too.
        """
        merge_no = self.result.notes().get("merges", 0) + 1
        incoming_df = materialize(normalize_line_items(items).distinct())
        new_lines = incoming_df.join(
            prefilter_by_keys(self._lines.read(), incoming_df, ["order_reference"]),
            LINE_FIELDS,
            "left_anti",
        )
        self._lines.append(new_lines.withColumn("merge_no", F.lit(merge_no)))

        line_totals = aggregate_line_items(
            self._lines.read().filter(F.col("merge_no") == merge_no)
        )
        order_headers = orders.filter(F.col("order_reference") != "").select(
            "order_reference", *self._HEAD
        )
        self.result.append(
            union_by_name([order_headers, line_totals]), {"merges": merge_no}
        )

    def _combine(self, deltas_df: DataFrame) -> DataFrame:
        merged_df = deltas_df.groupBy("order_reference").agg(
            F.max(F.struct(*self._HEAD)).alias("head"),
            sum_integers("line_count").alias("line_count"),
            total("total_price").alias("total_price"),
        )
        return merged_df.select("*", "head.*")
