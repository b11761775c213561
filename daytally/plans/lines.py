"""Row-level joins between the orders, items and customers of a batch.

References must match exactly, and empty references match each other. Every join salts its hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.feed import Feed
from daytally.functions.amounts import starts_negative
from daytally.operators.keyed import first_per_key
from daytally.operators.reshape import prefer_right, suffix_overlapping_columns
from daytally.operators.sequence import collect_pages
from daytally.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_per_key_set,
    skew_join,
)
from daytally.plans.books import get_first_buyers


def get_orders_with_known_customer(feed: Feed) -> DataFrame:
    """Return order rows with a matching customer, once each even if the customer has duplicate rows."""
    return _filter_by_keys(feed.orders, feed.customers, feed.customer_key, "left_semi")


def get_orders_with_unknown_customer(feed: Feed) -> DataFrame:
    """Return order rows with no matching customer."""
    return _filter_by_keys(feed.orders, feed.customers, feed.customer_key, "left_anti")


def get_orphan_items(feed: Feed) -> DataFrame:
    """Return item rows with no matching order. An order with an unknown customer still counts as a match."""
    return _filter_by_keys(feed.items, feed.orders, feed.order_key, "left_anti")


def get_orders_without_items(feed: Feed) -> DataFrame:
    """Return order rows with no matching items."""
    return _filter_by_keys(feed.orders, feed.items, feed.order_key, "left_anti")


def get_customers_without_orders(feed: Feed) -> DataFrame:
    """Return customer rows with no matching orders."""
    return _filter_by_keys(feed.customers, feed.orders, feed.customer_key, "left_anti")


def get_items_with_negative_price(feed: Feed) -> DataFrame:
    """Return item rows whose price starts with a negative number."""
    return feed.items.filter(starts_negative(F.col("total_price")))


def join_items_to_buyers(feed: Feed) -> DataFrame:
    """Left join items to `get_first_buyers`. The added columns are null for items with no matching order."""
    return skew_join(
        feed.items,
        get_first_buyers(feed.orders, feed.order_key),
        feed.order_key,
        "left",
    )


def join_orders_to_items(feed: Feed) -> DataFrame:
    """Inner join orders to items on the order key. `id_x` is the order's id and `id_y` is the item's."""
    _, orders, items = _rename_row_ids(feed)
    orders, items = suffix_overlapping_columns(orders, items, feed.order_key)
    return _join_items(feed, orders, items, "inner")


def matched_lines(feed: Feed) -> DataFrame:
    """Inner join orders, items and customers, giving the `join_orders_to_items` columns plus the customer's.

    Customers are joined to orders first, rather than to the much larger order lines, so items are shuffled once.
    """
    customers, orders, items = _rename_row_ids(feed)
    orders, items = suffix_overlapping_columns(orders, items, feed.order_key)
    hot_customer_keys, hot_order_keys = find_hot_keys_per_key_set(
        feed.orders, feed.customer_key, feed.order_key
    )
    orders = skew_join(
        orders,
        customers,
        feed.customer_key,
        left_id="order_row_id",
        right_id="customer_row_id",
        left_hot=hot_customer_keys,
    )
    return _join_items(feed, orders, items, "inner", hot_order_keys)


def known_order_lines(feed: Feed) -> DataFrame:
    """Left join the orders of known customers to their items. An order row without items appears once, with nulls."""
    _, _, items = _rename_row_ids(feed)
    orders = get_orders_with_known_customer(feed).withColumnRenamed(
        "row_id", "order_row_id"
    )
    orders, items = suffix_overlapping_columns(orders, items, feed.order_key)
    return _join_items(feed, orders, items, "left")


def join_items_to_first_order(feed: Feed) -> DataFrame:
    """Left join each item to its first matching order row, giving exactly one row per item. `id` is the item's."""
    _, orders, items = _rename_row_ids(feed)
    first_orders = first_per_key(orders.drop("id"), feed.order_key, ["order_row_id"])
    return skew_join(items, first_orders, feed.order_key, "left", left_id="item_row_id")


def first_match_lines(feed: Feed) -> DataFrame:
    """Extend `join_items_to_first_order` with the order's first matching customer row, whose `id` takes precedence."""
    customers, orders, items = _rename_row_ids(feed)
    first_customers = first_per_key(customers, feed.customer_key, ["customer_row_id"])
    first_orders = first_per_key(orders.drop("id"), feed.order_key, ["order_row_id"])
    hot_customer_keys = find_hot_keys(feed.orders, feed.customer_key)
    order_headers = skew_join(
        first_orders,
        first_customers,
        feed.customer_key,
        "left",
        left_id="order_row_id",
        left_hot=hot_customer_keys,
    )
    items, order_headers = suffix_overlapping_columns(
        items, order_headers, feed.order_key
    )
    joined_df = skew_join(
        items, order_headers, feed.order_key, "left", left_id="item_row_id"
    )
    return prefer_right(joined_df, matched=F.col("customer_row_id").isNotNull())


def paginate_items(feed: Feed, page_size: int = 1_000) -> DataFrame:
    """Collect each order's items into arrays in file order, paginated to limit row size for very large orders."""
    item = F.struct("row_id", "id", "item_name", "quantity", "total_price")
    pages = collect_pages(feed.items, feed.order_key, ["row_id"], item, page_size)
    return pages.select(
        *feed.batch,
        "order_reference",
        "page_no",
        F.size("page").alias("item_count"),
        F.col("page").alias("item_list"),
    )


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return skew_join(df, other_df.select(*keys).distinct(), keys, how).select(
        *df.columns
    )


def _rename_row_ids(feed: Feed) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        feed.customers.withColumnRenamed("row_id", "customer_row_id"),
        feed.orders.withColumnRenamed("row_id", "order_row_id"),
        feed.items.withColumnRenamed("row_id", "item_row_id"),
    )


def _join_items(
    feed: Feed,
    orders: DataFrame,
    items: DataFrame,
    how: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    hot_keys = (
        find_hot_keys(feed.orders, feed.order_key) if hot_keys is None else hot_keys
    )
    return skew_join(
        orders,
        items,
        feed.order_key,
        how,
        left_id="order_row_id",
        right_id="item_row_id",
        left_hot=hot_keys,
    )
