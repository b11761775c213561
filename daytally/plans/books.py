"""Feed aggregates used to build summaries and error messages.

Items, by far the largest input, are aggregated per order on the map side. Raw item rows are never shuffled
or joined, and even an order with a third of all items produces just one row per scan task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.feed import Feed
from daytally.functions.amounts import starts_negative, strict_amount, total
from daytally.operators.keyed import count_per_key, first_per_key
from daytally.operators.skew import HotKeys, find_hot_keys_per_key_set, skew_join
from daytally.session import materialize

# Parses a price string into an amount, or null if the price is invalid.
PriceParser = Callable[[Column], Column]


def aggregate_items(
    items: DataFrame, keys: Sequence[str], parse: PriceParser = strict_amount
) -> DataFrame:
    """Aggregate items by key into `total_price` and the counts `item_rows`, `invalid_prices` and `negative_prices`."""
    raw_price = F.col("total_price")
    return (
        items.withColumn("amount", parse(raw_price))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("item_rows"),
            total("amount").alias("total_price"),
            F.count_if(F.isnull("amount")).alias("invalid_prices"),
            F.count_if(starts_negative(raw_price)).alias("negative_prices"),
        )
    )


def get_first_buyers(orders: DataFrame, order_key: Sequence[str]) -> DataFrame:
    """Per order: the `customer_reference` on its first row, and `has_order` to mark a match after a join."""
    first_rows = first_per_key(
        orders.select(*order_key, "customer_reference", "row_id"), order_key
    )
    return first_rows.select(
        *order_key, "customer_reference", F.lit(True).alias("has_order")
    )


class FeedAggregates:
    """Aggregated DataFrames for one feed and the joins between them. Each is computed only if a plan uses it.

    Attributes:
        listings: one row per known customer, with its row count in `customer_rows`.
        orders: every order row with its references, the `order_fields`, and a `row_hash` for salting.
        item_totals: the result of `aggregate_items` per order.
    """

    def __init__(
        self,
        feed: Feed,
        parse: PriceParser = strict_amount,
        order_fields: Sequence[str] = (),
    ) -> None:
        self._feed = feed
        self.batch = feed.batch
        self.customer_key = feed.customer_key
        self.order_key = feed.order_key
        self.listings = count_per_key(
            feed.customers, feed.customer_key, "customer_rows"
        )
        self.orders = feed.orders.select(
            *feed.order_key,
            "customer_reference",
            *order_fields,
            F.xxhash64("row_id").alias("row_hash"),
        )
        self.item_totals = aggregate_items(feed.items, feed.order_key, parse)

    @cached_property
    def priced_orders(self) -> DataFrame:
        """Every order row with its item totals, which are null if it has no items."""
        return self._with_item_totals(self.orders, "left")

    @cached_property
    def checked_orders(self) -> DataFrame:
        """Every order row with its `customer_rows` count, which is null if the customer is unknown."""
        return self._with_listings(self.orders)

    @cached_property
    def credited_items(self) -> DataFrame:
        """Item totals with the columns from `get_first_buyers`, which are null if no order matches."""
        return self.item_totals.join(
            get_first_buyers(self._feed.orders, self.order_key), self.order_key, "left"
        )

    @cached_property
    def orphan_items(self) -> DataFrame:
        """Item totals with no matching order."""
        return self.credited_items.filter(F.isnull("has_order"))

    @property
    def buyer_key(self) -> list[str]:
        """The columns to group `priced_orders` by before calling `only_listed`."""
        return self.customer_key

    def only_listed(self, buyers: DataFrame) -> DataFrame:
        """Filter a DataFrame with one row per `buyer_key` to known customers, and add `customer_rows`.

        Aggregating first avoids skew: both join sides have one row per customer, even for a walk-in account.
        """
        return buyers.join(self.listings, self.customer_key)

    @cached_property
    def hot(self) -> dict[str, HotKeys]:
        """The hot customer and order keys in the order rows, under 'customers' and 'orders'."""
        hot_customer_keys, hot_order_keys = find_hot_keys_per_key_set(
            self.orders, self.customer_key, self.order_key
        )
        return {"customers": hot_customer_keys, "orders": hot_order_keys}

    def _with_listings(self, orders: DataFrame) -> DataFrame:
        hot_keys = self.hot["customers"]
        return skew_join(
            orders,
            self.listings,
            self.customer_key,
            "left",
            left_id="row_hash",
            left_hot=hot_keys,
        )

    def _with_item_totals(self, orders: DataFrame, how: str) -> DataFrame:
        hot_keys = self.hot["orders"]
        return skew_join(
            orders,
            self.item_totals,
            self.order_key,
            how,
            left_id="row_hash",
            left_hot=hot_keys,
        )


class JoinedFeedAggregates(FeedAggregates):
    """Aggregates derived from one joined DataFrame, `ledger`, for jobs that need both summaries and errors."""

    @cached_property
    def ledger(self) -> DataFrame:
        """Every order row with its `customer_rows` count and item totals, plus item totals with no matching order."""
        return self._with_item_totals(
            self._with_listings(self.orders).withColumn("has_order", F.lit(True)),
            "full",
        )

    def pinned(self) -> Self:
        """Materialize `ledger` so that all DataFrames later derived from it share one scan of the feed."""
        self.ledger = materialize(self.ledger)
        return self

    @cached_property
    def priced_orders(self) -> DataFrame:
        return self.ledger.filter("has_order")

    @cached_property
    def checked_orders(self) -> DataFrame:
        return self.ledger.filter("has_order")

    @cached_property
    def orphan_items(self) -> DataFrame:
        return self.ledger.filter(F.isnull("has_order"))

    @property
    def buyer_key(self) -> list[str]:
        return [*self.customer_key, "customer_rows"]

    def only_listed(self, buyers: DataFrame) -> DataFrame:
        return buyers.filter(F.isnotnull("customer_rows"))
