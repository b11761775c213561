"""The three definitions of a customer's order count and spend within a batch.

Each function returns the batch columns, `customer_reference`, `order_count` and `total_price`. Results
match on clean data in which every order has items; see the README's profile table for the differences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.amounts import TOTAL_TYPE, total, sum_integers
from daytally.functions.text import empty_to_null
from daytally.plans.books import FeedAggregates

# Fallback customer reference for orphan items in the item-driven summary.
NO_ORDER_ACCOUNT = "undefined"

_COLUMNS = ("customer_reference", "order_count", "total_price")


def all_orders(books: FeedAggregates) -> DataFrame:
    """Count and sum all order rows for each known customer, including orders without items.

    The additional `invalid_prices` column counts the invalid prices encountered in the customer's sum.
    If the aggregates retain the orders' `row_id`, the summary includes each customer's lowest `row_id`.
    """
    lineage_columns = {"row_id"}.intersection(books.orders.columns)
    customer_totals = books.priced_orders.groupBy(*books.buyer_key).agg(
        F.count("*").alias("order_count"),
        total("total_price").alias("total_price"),
        sum_integers("invalid_prices").alias("invalid_prices"),
        *(F.min(name).alias(name) for name in lineage_columns),
    )
    return books.only_listed(customer_totals).select(
        *books.batch, *_COLUMNS, "invalid_prices", *lineage_columns
    )


def matched(books: FeedAggregates) -> DataFrame:
    """Count distinct orders and sum prices over the inner join of customers, orders and items.

    The row-level join is never materialized: a customer with n customer rows has their total multiplied by n.
    """
    customer_totals = (
        books.priced_orders.filter(
            F.col("item_rows").isNotNull() & (F.col("customer_reference") != "")
        )
        .groupBy(*books.buyer_key, "order_reference")
        .agg(total("total_price").alias("total_price"))
        .groupBy(*books.buyer_key)
        .agg(
            F.count(empty_to_null("order_reference")).alias("order_count"),
            total("total_price").alias("total_price"),
        )
    )
    scaled_total = (F.col("total_price") * F.col("customer_rows")).cast(TOTAL_TYPE)
    return (
        books.only_listed(customer_totals)
        .withColumn("total_price", scaled_total)
        .select(*books.batch, *_COLUMNS)
    )


def item_driven(books: FeedAggregates) -> DataFrame:
    """Attribute every item to its order's first customer, known or unknown, so that no price is dropped."""
    return books.credited_items.groupBy(*books.batch, get_attributed_customer()).agg(
        F.count("*").alias("order_count"), total("total_price").alias("total_price")
    )


def get_attributed_customer() -> Column:
    """Return the first customer of an item's order, or `NO_ORDER_ACCOUNT` for an orphan item."""
    return F.coalesce("customer_reference", F.lit(NO_ORDER_ACCOUNT)).alias(
        "customer_reference"
    )
