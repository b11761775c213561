"""Breakdowns of reported spend. All of these reports treat an invalid price as 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.feed import Feed
from daytally.functions.amounts import (
    TOTAL_TYPE,
    strict_amount,
    total,
    usable_quantity,
    sum_integers,
)
from daytally.functions.text import fold, null_to_empty, empty_to_null
from daytally.operators.keyed import last_per_key, top_n_per_key
from daytally.operators.reshape import union_by_name
from daytally.operators.skew import skew_join
from daytally.plans import summaries
from daytally.plans.books import FeedAggregates
from daytally.session import materialize


def compute_daily_summaries(feed: Feed) -> DataFrame:
    """Return the daily order count and spend for each known customer."""
    return summaries.all_orders(FeedAggregates(feed)).drop("invalid_prices")


def compute_running_spend(daily_summaries: DataFrame) -> DataFrame:
    """Add trailing-week spend, running totals and days since the previous row to `compute_daily_summaries` output.

    Each window partition has at most one row per day, even for a hot key such as a walk-in account.
    """
    date_window = Window.partitionBy("customer_reference").orderBy("day_no")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_summaries.withColumn("day_no", F.unix_date("batch_date")).select(
        *daily_summaries.columns,
        F.sum("total_price")
        .over(date_window.rangeBetween(-6, 0))
        .cast(TOTAL_TYPE)
        .alias("week_total"),
        F.sum("order_count").over(cumulative_window).alias("orders_to_date"),
        F.sum("total_price")
        .over(cumulative_window)
        .cast(TOTAL_TYPE)
        .alias("total_to_date"),
        (F.col("day_no") - F.lag("day_no").over(date_window)).alias(
            "days_since_previous"
        ),
    )


def rank_top_spenders(daily_summaries: DataFrame, n: int = 20) -> DataFrame:
    """Return each day's top `n` spenders from `compute_daily_summaries`, with rank (`place`) and spend share."""
    daily_summaries = materialize(daily_summaries)
    daily_totals = daily_summaries.groupBy("batch_date").agg(
        F.sum("total_price").alias("day_total")
    )
    ranked = top_n_per_key(
        daily_summaries,
        ["batch_date"],
        [F.desc("total_price"), "customer_reference"],
        n,
        "place",
    )
    share = F.try_divide(
        F.col("total_price").cast("double"), F.col("day_total").cast("double")
    )
    return ranked.join(daily_totals, "batch_date").select(
        "batch_date",
        "place",
        "customer_reference",
        "order_count",
        "total_price",
        share.alias("spend_share"),
    )


def spend_by_status(feed: Feed) -> DataFrame:
    """Aggregate daily reported orders, customers and spend by normalized order status and latest customer status."""
    aggregates = FeedAggregates(feed, order_fields=["order_status"])
    order_totals = aggregates.priced_orders.groupBy(
        *feed.customer_key, fold("order_status").alias("order_status")
    ).agg(F.count("*").alias("order_count"), total("total_price").alias("total_price"))
    customers = last_per_key(
        feed.customers.select(*feed.customer_key, "status", "row_id"), feed.customer_key
    )
    return (
        skew_join(
            order_totals,
            customers,
            feed.customer_key,
            left_id="order_status",
            left_hot=aggregates.hot["customers"],
        )
        .groupBy(*feed.batch, "order_status", fold("status").alias("customer_status"))
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count("*").alias("customer_count"),
            total("total_price").alias("total_price"),
        )
    )


def compute_control_totals(feed: Feed) -> DataFrame:
    """Reconcile each day's item total with its reported spend.

    `item_total` splits into `orphan_total` (no order), `unlisted_total` (no order row with a known
    customer) and `counted_total`. Duplicate order rows count their items again (`repeat_total`), so
    `reported_total` is `counted_total` plus `repeat_total`.
    """
    aggregates = FeedAggregates(feed)
    order_counts = aggregates.checked_orders.groupBy(*feed.order_key).agg(
        F.count("customer_rows").alias("times_counted")
    )
    price = F.col("total_price")
    times_counted = F.col("times_counted")
    return (
        aggregates.item_totals.join(order_counts, feed.order_key, "left")
        .groupBy(*feed.batch)
        .agg(
            F.sum("item_rows").alias("item_rows"),
            F.sum("invalid_prices").alias("invalid_prices"),
            total(price).alias("item_total"),
            total(F.when(times_counted.isNull(), price)).alias("orphan_total"),
            total(F.when(times_counted == 0, price)).alias("unlisted_total"),
            total(F.when(times_counted > 0, price)).alias("counted_total"),
            total(F.when(times_counted > 0, price * (times_counted - 1))).alias(
                "repeat_total"
            ),
            total(price * times_counted).alias("reported_total"),
        )
    )


def compare_profiles(feed: Feed) -> DataFrame:
    """Compare the three summaries per customer under the same price rule, flagging whether they `agree`."""
    aggregates = FeedAggregates(feed)
    profiles = {
        "all": summaries.all_orders,
        "matched": summaries.matched,
        "item": summaries.item_driven,
    }
    results = union_by_name(
        summarise(aggregates).select(
            *feed.customer_key,
            F.col("order_count").alias(f"{name}_count"),
            F.col("total_price").alias(f"{name}_total"),
        )
        for name, summarise in profiles.items()
    )
    measures = [name for name in results.columns if name not in feed.customer_key]
    comparison = results.groupBy(*feed.batch, "customer_reference").agg(
        *(F.max(name).alias(name) for name in measures)
    )
    all_orders, matched, item_driven = (
        F.array(f"{name}_count", f"{name}_total") for name in profiles
    )
    return comparison.withColumn(
        "agree", (all_orders == matched) & (matched == item_driven)
    )


def item_summary(items: DataFrame) -> DataFrame:
    """Aggregate line count, distinct orders, units, spend and refunds per item name across all days."""
    amount = F.col("amount")
    per_order = (
        items.withColumn("amount", strict_amount(F.col("total_price")))
        .groupBy(
            null_to_empty("item_name").alias("item_name"),
            empty_to_null("order_reference").alias("order_reference"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.sum(usable_quantity(F.col("quantity"))).alias("units"),
            F.sum(amount).alias("total_price"),
            F.sum(F.when(amount < 0, amount)).alias("refund_total"),
        )
    )
    return per_order.groupBy("item_name").agg(
        F.sum("line_count").alias("line_count"),
        F.count("order_reference").alias("order_count"),
        sum_integers("units").alias("units"),
        total("total_price").alias("total_price"),
        total("refund_total").alias("refund_total"),
    )
