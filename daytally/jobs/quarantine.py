"""Jobs that quarantine invalid rows instead of failing the whole daily batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.feed import ENTITIES, FIELDS, Feed
from daytally.functions.amounts import (
    PRICE_TYPE,
    TOTAL_TYPE,
    strict_amount,
    whole_number,
)
from daytally.operators.keyed import distinct_days
from daytally.operators.reshape import is_blank, split_on_blank, union_by_name
from daytally.operators.skew import broadcast_if_small, skew_join
from daytally.plans import lines, summaries
from daytally.plans.books import JoinedFeedAggregates
from daytally.plans.profiles import ALL_ORDERS
from daytally.session import cached, run_concurrently
from daytally.sources.tables import SCHEMAS
from daytally.storage.table import Table

# Data type and parser for each numeric field, in alphabetical order.
_NUMERIC_PARSERS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "id": ("bigint", whole_number),
    "order_timestamp": ("bigint", whole_number),
    "quantity": ("int", partial(whole_number, data_type="int")),
    "total_price": (PRICE_TYPE, strict_amount),
}


class TypedLoad:
    """Loads the raw string feed into one typed table per entity, partitioned by day.

    Rows with a non-blank numeric field that fails to parse go to `quarantine` instead, with the successfully
    parsed values, the failed column names in `bad_columns`, and all original string values in `raw`.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        # Feeds arrive grouped by day, so valid rows can be written without a shuffle.
        self.tables = {
            entity: Table(
                spark,
                f"{output}/{entity}",
                _build_typed_schema(fields),
                by_day="batch_date",
                rebalance=False,
            )
            for entity, fields in FIELDS.items()
        }
        schema = f"entity string, {_build_typed_schema(tuple(_NUMERIC_PARSERS))}, bad_columns string, raw map<string, string>"
        self.quarantine = Table(
            spark, f"{output}/quarantine", schema, by_day="batch_date"
        )

    def run(self, entity_dfs: Mapping[str, DataFrame]) -> None:
        """Overwrite every day present in any of `entity_dfs`, across all four tables."""
        days = distinct_days(Feed.of(entity_dfs).batches())
        typed_dfs = {
            entity: _parse_numeric_columns(entity, entity_dfs[entity])
            for entity in ENTITIES
        }
        is_invalid = F.col("bad_columns") != ""
        run_concurrently(
            self._spark,
            *(
                partial(self.tables[entity].replace, df.filter(~is_invalid), days)
                for entity, df in typed_dfs.items()
            ),
            partial(
                self.quarantine.replace,
                union_by_name(df.filter(is_invalid) for df in typed_dfs.values()),
                days,
            ),
        )

    def audit(self) -> DataFrame:
        """Return the numeric columns and `bad_columns` for all loaded and quarantined rows."""
        loaded_dfs = (
            table.read().withColumns(
                {"entity": F.lit(entity), "bad_columns": F.lit("")}
            )
            for entity, table in self.tables.items()
        )
        combined_df = union_by_name([*loaded_dfs, self.quarantine.read()])
        return combined_df.select(
            "entity", "row_id", "batch_date", *_NUMERIC_PARSERS, "bad_columns"
        )


class QuarantinedSummary:
    """Builds the daily all-orders summary, counting invalid prices as 0 and quarantining their rows for repair."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        schema = (
            "batch_date date, customer_reference string, order_count bigint, "
            f"total_price {TOTAL_TYPE}, invalid_prices bigint"
        )
        self.summaries = Table(
            spark, f"{output}/summaries", schema, by_day="batch_date"
        )
        self.quarantine = Table(
            spark, f"{output}/quarantine", SCHEMAS["daily_items"], by_day="batch_date"
        )

    def run(self, feed: Feed) -> None:
        """Overwrite the feed's days. An invalid item is quarantined once, and only if a customer total includes it."""
        days = distinct_days(feed.batches())
        aggregates = JoinedFeedAggregates(feed)
        with cached(aggregates.ledger):
            affected_keys = aggregates.ledger.filter(ALL_ORDERS.stop_if).select(
                *feed.order_key
            )
            # Invalid prices come in bursts, so only a few days of items need to be rescanned.
            candidate_df = feed.items.filter(
                F.col("batch_date").isin(distinct_days(affected_keys))
            )
            invalid_df = candidate_df.filter(
                strict_amount(F.col("total_price")).isNull()
            )
            quarantined_df = skew_join(
                invalid_df,
                broadcast_if_small(affected_keys.distinct()),
                feed.order_key,
                "left_semi",
            )
            run_concurrently(
                self._spark,
                partial(self.summaries.replace, summaries.all_orders(aggregates), days),
                partial(self.quarantine.replace, quarantined_df, days),
            )


class BuyerSplit:
    """Splits line items into two tables: `present` if the order has a customer reference, otherwise `blank`."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        schema = "row_id bigint, batch_date date, order_reference string, customer_reference string"
        self.present = Table(spark, f"{output}/present", schema)
        self.blank = Table(spark, f"{output}/blank", schema)

    def run(self, feed: Feed) -> None:
        """Overwrite both tables."""
        items = lines.join_items_to_buyers(feed).select(
            "row_id", *feed.order_key, "customer_reference"
        )
        with cached(items):
            present_df, blank_df = split_on_blank(items, "customer_reference")
            run_concurrently(
                self._spark,
                partial(self.present.replace, present_df),
                partial(self.blank.replace, blank_df),
            )


def _build_typed_schema(fields: tuple[str, ...]) -> str:
    columns = (
        f"{name} {_NUMERIC_PARSERS[name][0] if name in _NUMERIC_PARSERS else 'string'}"
        for name in fields
    )
    return ", ".join(["row_id bigint", "batch_date date", *columns])


def _parse_numeric_columns(entity: str, df: DataFrame) -> DataFrame:
    parsed = {
        name: parse(F.col(name))
        for name, (_, parse) in _NUMERIC_PARSERS.items()
        if name in FIELDS[entity]
    }
    bad_columns = (
        F.when(~is_blank(name) & value.isNull(), name) for name, value in parsed.items()
    )
    raw = F.map_from_arrays(F.lit(list(FIELDS[entity])), F.array(*FIELDS[entity]))
    return df.withColumns(
        {
            "entity": F.lit(entity),
            "bad_columns": F.concat_ws(",", *bad_columns),
            "raw": raw,
            **parsed,
        }
    )
