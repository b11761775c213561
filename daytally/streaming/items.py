"""Incremental aggregations and joins over streaming items and orders."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.feed import REFERENCES
from daytally.functions.amounts import TOTAL_TYPE, lenient_amount, total
from daytally.functions.text import null_to_empty
from daytally.operators.keyed import distinct_days, prefilter_by_keys
from daytally.operators.reshape import union_by_name
from daytally.operators.skew import skew_join
from daytally.plans.books import get_first_buyers, aggregate_items
from daytally.plans.summaries import get_attributed_customer
from daytally.session import materialize, run_concurrently
from daytally.sources.tables import read_table, stream_table
from daytally.storage.deltas import DeltaStore
from daytally.storage.table import Table
from daytally.streaming.job import LiveResult, MicroBatchWriter

_ORDER_KEY = ["order_reference", "batch_date"]
_DAYS_PER_PERIOD = 32

_SUMMARY_SCHEMA = f"batch_date date, customer_reference string, order_count bigint, item_rows bigint, total_price {TOTAL_TYPE}"
_COUNTED_ORDERS_SCHEMA = "batch_date date, order_reference string"
_ITEM_FIELDS_DDL = "item_row_id bigint, item_date date"
_ORDER_FIELDS_DDL = "order_row_id bigint, order_date date, customer_reference string"
_ITEMS_SCHEMA = f"{_ITEM_FIELDS_DDL}, order_reference string, load_no bigint"
_ORDERS_SCHEMA = f"{_ORDER_FIELDS_DDL}, order_reference string, load_no bigint"
_MATCHES_SCHEMA = f"{_ITEM_FIELDS_DDL}, {_ORDER_FIELDS_DDL}, order_reference string, order_came_later boolean, found_on date"


class CustomerSpend(LiveResult):
    """Maintains daily spend per customer by joining streaming items to static orders."""

    def __init__(self, orders: DataFrame, root: str) -> None:
        super().__init__(orders.sparkSession, root)
        self._orders = orders.withColumns(
            {name: null_to_empty(name) for name in REFERENCES}
        )
        self.result = DeltaStore(
            Table(self.spark, f"{root}/summary", _SUMMARY_SCHEMA, by_day="batch_date"),
            _aggregate_spend,
        )
        self._counted = Table(
            self.spark, f"{root}/counted", _COUNTED_ORDERS_SCHEMA, by_day="batch_date"
        )

    @classmethod
    def over_tables(
        cls, spark: SparkSession, input_dir: str, root: str
    ) -> tuple[Self, DataFrame]:
        return cls(read_table(spark, input_dir, "daily_orders"), root), stream_table(
            spark, input_dir, "daily_items"
        )

    def read(self) -> DataFrame:
        return self.result.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "batch_date",
            null_to_empty("order_reference").alias("order_reference"),
            "total_price",
        )

    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        """Update the summary. Counted orders are tracked because an order's items can span micro-batches."""
        totals = materialize(
            aggregate_items(batch_df, _ORDER_KEY, lenient_amount).select(
                *_ORDER_KEY, "item_rows", "total_price"
            )
        )
        dates = distinct_days(totals)
        orders = prefilter_by_keys(
            self._orders.filter(F.col("batch_date").isin(dates)), totals, _ORDER_KEY
        )
        counted_orders = prefilter_by_keys(
            self._counted.read(dates), totals, _ORDER_KEY
        ).withColumn("counted", F.lit(True))
        totals = totals.join(counted_orders, _ORDER_KEY, "left").withColumn(
            "order_count", F.isnull("counted").cast("int")
        )

        writer.append(
            self.result,
            totals.join(get_first_buyers(orders, _ORDER_KEY), _ORDER_KEY, "left"),
        )
        writer.append(self._counted, totals.filter(F.isnull("counted")))


class OrderItemMatch(LiveResult):
    """Joins each item to its order rows dated within `max_days_apart` days, regardless of arrival order.

    Consumes the combined stream returned by `both`. Each micro-batch joins new items to all orders, and new
    orders to previously stored items, so every match is emitted exactly once.
    """

    def __init__(self, spark: SparkSession, root: str, max_days_apart: int = 3) -> None:
        super().__init__(spark, root)
        self._reach = max_days_apart
        self._items = Table(
            spark, f"{root}/items", _ITEMS_SCHEMA, by_day="item_date", rebalance=False
        )
        self._orders = Table(
            spark,
            f"{root}/orders",
            _ORDERS_SCHEMA,
            by_day="order_date",
            rebalance=False,
        )
        # Partition matches by the micro-batch's latest date so that each task writes a single file.
        self._matches = Table(
            spark,
            f"{root}/matches",
            _MATCHES_SCHEMA,
            by_day="found_on",
            rebalance=False,
        )

    @classmethod
    def over_tables(
        cls, spark: SparkSession, input_dir: str, root: str
    ) -> tuple[Self, DataFrame]:
        orders, items = (
            stream_table(spark, input_dir, name)
            for name in ("daily_orders", "daily_items")
        )
        return cls(spark, root), cls.both(orders, items)

    @staticmethod
    def both(orders: DataFrame, items: DataFrame) -> DataFrame:
        """Union the order and item streams so that they share a checkpoint."""
        customer_ref, order_ref = (
            null_to_empty(name).alias(name) for name in REFERENCES
        )
        row_id = F.col("row_id")
        batch_date = F.col("batch_date")
        order_rows = orders.select(
            row_id.alias("order_row_id"),
            batch_date.alias("order_date"),
            order_ref,
            customer_ref,
        )
        return union_by_name(
            [
                order_rows,
                items.select(
                    row_id.alias("item_row_id"),
                    batch_date.alias("item_date"),
                    order_ref,
                ),
            ]
        )

    def read(self) -> DataFrame:
        """Return all matches so far, plus one row with null order fields for each unmatched item."""
        matches = self._matches.read()
        is_matched = F.isnotnull("order_row_id")
        late_matched_ids = (
            matches.filter("order_came_later").select("item_row_id").distinct()
        )
        unmatched_items = matches.filter(~is_matched).join(
            late_matched_ids, "item_row_id", "left_anti"
        )
        return union_by_name([matches.filter(is_matched), unmatched_items]).select(
            "item_row_id",
            "order_row_id",
            "item_date",
            "order_date",
            "order_reference",
            "customer_reference",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Drop orders with an empty reference, since they can never match."""
        return stream_df.filter(
            F.col("order_row_id").isNull() | (F.col("order_reference") != "")
        )

    def process(self, batch_df: DataFrame, writer: MicroBatchWriter) -> None:
        """Store both sides, then join them. The load number advances only after the matches are committed."""
        load_no = self._matches.version()
        batch_df = batch_df.withColumn("load_no", F.lit(load_no))
        dates, *_ = run_concurrently(
            self.spark,
            partial(
                distinct_days,
                batch_df.select(
                    F.coalesce("item_date", "order_date").alias("batch_date")
                ),
            ),
            partial(
                writer.append, self._items, batch_df.filter(F.isnotnull("item_row_id"))
            ),
            partial(
                writer.append,
                self._orders,
                batch_df.filter(F.isnotnull("order_row_id")),
            ),
        )
        items = self._items.read(self._around(dates))
        orders = self._orders.read(self._around(dates))
        is_new = F.col("load_no") == load_no
        match_dfs = [
            self._pair(
                items.filter(is_new),
                prefilter_by_keys(orders, batch_df, ["order_reference"]),
                "left",
            )
        ]
        if load_no:
            late_matches = self._pair(
                items.filter(~is_new), orders.filter(is_new), "inner"
            )
            match_dfs.append(late_matches.withColumn("order_came_later", F.lit(True)))
        writer.append(
            self._matches,
            union_by_name(match_dfs).withColumn(
                "found_on", F.lit(max(dates, default=None))
            ),
        )

    def _around(self, dates: Iterable[date]) -> set[date]:
        return {
            day + timedelta(offset)
            for day in dates
            for offset in range(-self._reach, self._reach + 1)
        }

    def _pair(self, items: DataFrame, orders: DataFrame, how: str) -> DataFrame:
        """Range join on order reference and period. Orders near a boundary are replicated to adjacent periods."""
        first_period, last_period = (
            _get_period_index(F.date_add("order_date", offset))
            for offset in (-self._reach, self._reach)
        )
        return skew_join(
            items.drop("load_no").withColumn(
                "period", _get_period_index(F.col("item_date"))
            ),
            orders.drop("load_no").withColumn(
                "period", F.explode(F.sequence(first_period, last_period))
            ),
            ["order_reference", "period"],
            how,
            left_id="item_row_id",
            right_id="order_row_id",
            condition=F.abs(F.datediff("item_date", "order_date")) <= self._reach,
        )


def _aggregate_spend(parts: DataFrame) -> DataFrame:
    return parts.groupBy("batch_date", get_attributed_customer()).agg(
        F.sum("order_count").alias("order_count"),
        F.sum("item_rows").alias("item_rows"),
        total("total_price").alias("total_price"),
    )


def _get_period_index(date_col: Column) -> Column:
    return F.floor(F.unix_date(date_col) / _DAYS_PER_PERIOD)
