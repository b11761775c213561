"""Cross-day order aggregation that deduplicates re-sent orders and line items and includes late-arriving items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.feed import FIELDS, Feed
from daytally.functions.amounts import strict_amount, total
from daytally.functions.text import null_to_empty
from daytally.operators.keyed import last_per_key

LINE_FIELDS = list(FIELDS["items"])
RECENCY_COLUMNS = ("batch_date", "row_id")


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return the latest row for each non-empty order reference."""
    orders_with_reference = orders.filter(F.col("order_reference") != "")
    return last_per_key(orders_with_reference, ["order_reference"], RECENCY_COLUMNS)


def normalize_line_items(items: DataFrame) -> DataFrame:
    """Select the line fields of items with an order reference, replacing null with ''. Identical rows are duplicates."""
    return items.filter(F.col("order_reference") != "").select(
        *(null_to_empty(name).alias(name) for name in LINE_FIELDS)
    )


def aggregate_line_items(line_items: DataFrame) -> DataFrame:
    """Compute `line_count` and `total_price` per order, treating invalid prices as 0."""
    return line_items.groupBy("order_reference").agg(
        F.count("*").alias("line_count"),
        total(strict_amount(F.col("total_price"))).alias("total_price"),
    )


def period_summary(feed: Feed) -> DataFrame:
    """Compute order count and spend across all days for customers who have an order and appear in any customers file."""
    latest_orders = get_latest_orders(
        feed.orders.select("order_reference", "customer_reference", *RECENCY_COLUMNS)
    )
    customer_totals = (
        latest_orders.join(
            aggregate_line_items(normalize_line_items(feed.items).distinct()),
            "order_reference",
            "left",
        )
        .groupBy("customer_reference")
        .agg(
            F.count("*").alias("order_count"), total("total_price").alias("total_price")
        )
    )
    known_customers = (
        feed.customers.select("customer_reference")
        .filter(F.col("customer_reference") != "")
        .distinct()
    )
    return customer_totals.join(known_customers, "customer_reference")
