"""Reports that trace broken references to a match on another day, a typo or a linked account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.feed import Feed
from daytally.functions.text import fold
from daytally.operators.components import connected_components
from daytally.operators.keyed import (
    count_per_key,
    first_per_key,
    last_per_key,
    unmatched_keys,
)
from daytally.operators.near_match import one_edit_join
from daytally.operators.nearest import find_missing_with_nearest_rows
from daytally.operators.skew import skew_join
from daytally.session import materialize


def resolve_orphan_items(feed: Feed) -> DataFrame:
    """Match each day's orphan items to their order row on the nearest other day, preferring the earlier on ties."""
    has_reference = F.col("order_reference") != ""
    item_counts = count_per_key(
        feed.items.filter(has_reference), feed.order_key, "item_rows"
    )
    orders = feed.orders.filter(has_reference).select(
        *feed.order_key, "row_id", "customer_reference"
    )
    orphans = find_missing_with_nearest_rows(
        item_counts, first_per_key(orders, feed.order_key), "order_reference"
    )

    later_is_nearer = F.datediff("after.batch_date", "batch_date") < F.datediff(
        "batch_date", "before.batch_date"
    )
    match = F.when(later_is_nearer, F.col("after")).otherwise(
        F.coalesce("before", "after")
    )
    return orphans.withColumn("match", match).select(
        *feed.batch,
        "order_reference",
        "item_rows",
        F.col("match.row_id").alias("order_row_id"),
        F.col("match.batch_date").alias("order_date"),
        F.datediff("match.batch_date", "batch_date").alias("days_apart"),
        "match.customer_reference",
    )


def resolve_unknown_customers(feed: Feed) -> DataFrame:
    """Classify order rows with an unknown customer by whether that customer is listed earlier, later or never."""
    has_reference = F.col("customer_reference") != ""
    orders = feed.orders.filter(has_reference).select(
        "row_id", *feed.batch, "customer_reference", "order_reference"
    )
    customers = feed.customers.filter(has_reference).select(
        *feed.customer_key, "status", "row_id"
    )
    snapshots = last_per_key(customers, feed.customer_key).drop("row_id")
    unmatched = find_missing_with_nearest_rows(
        orders.select(*feed.customer_key).distinct(), snapshots, "customer_reference"
    )

    classification = (
        F.when(F.col("before").isNotNull(), "known_before")
        .when(F.col("after").isNotNull(), "listed_later")
        .otherwise("never_listed")
    )
    classified_customers = unmatched.select(
        *feed.customer_key,
        F.col("before.batch_date").alias("listed_before"),
        F.col("after.batch_date").alias("listed_after"),
        F.col("before.status").alias("last_status"),
        classification.alias("verdict"),
    )
    return skew_join(orders, classified_customers, feed.customer_key)


def find_repair_candidates(feed: Feed) -> DataFrame:
    """Find all known customer references within edit distance 1 of an unknown one, ignoring case and padding."""
    has_reference = F.trim("customer_reference") != ""
    known_customers = (
        feed.customers.filter(has_reference).select(*feed.customer_key).distinct()
    )
    order_counts = count_per_key(
        feed.orders.filter(has_reference), feed.customer_key, "order_rows"
    )

    unmatched = unmatched_keys(
        order_counts, known_customers, feed.customer_key
    ).withColumn("typed", fold("customer_reference"))
    candidates = known_customers.withColumnRenamed(
        "customer_reference", "candidate"
    ).withColumn("meant", fold("candidate"))
    matches = one_edit_join(unmatched, candidates, feed.batch, "typed", "meant")
    return matches.select(
        *feed.batch, "customer_reference", "candidate", "distance", "order_rows"
    )


def find_linked_accounts(orders: DataFrame) -> DataFrame:
    """Group customers that share an order, directly or transitively, and count each group's orders.

    An order's customers are each linked to its minimum customer reference rather than pairwise, so the
    number of edges never exceeds the number of order rows.
    """
    order_customers = orders.filter(
        (F.col("order_reference") != "") & (F.col("customer_reference") != "")
    ).select("row_id", "order_reference", "customer_reference")
    shared_orders = (
        order_customers.groupBy("order_reference")
        .agg(
            F.min("customer_reference").alias("smallest"),
            F.max("customer_reference").alias("largest"),
        )
        .filter(F.col("smallest") != F.col("largest"))
    )
    edges = skew_join(order_customers, shared_orders, ["order_reference"])
    members = materialize(
        connected_components(edges, "customer_reference", "smallest")
    ).toDF("customer_reference", "group_reference")
    group_stats = (
        skew_join(order_customers, members, ["customer_reference"])
        .groupBy("group_reference")
        .agg(
            F.count_distinct("customer_reference").alias("group_size"),
            F.count_distinct("order_reference").alias("group_orders"),
        )
    )
    return skew_join(
        members, group_stats, ["group_reference"], left_id="customer_reference"
    )
