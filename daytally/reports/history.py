"""Change history of customers and orders across daily files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.text import fold, null_to_empty
from daytally.operators.keyed import last_per_key

_TRACKED_COLUMNS = ("first_name", "last_name", "status")


def customer_history(customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer names and status, with each version valid until the next starts.

    Each day's snapshot is the customer's last row that day. Days on which the customer is absent are ignored.
    The windows run over these snapshots, so each partition has at most one row per day.
    """
    keyed_customers = customers.filter(F.col("customer_reference") != "").select(
        "customer_reference",
        "batch_date",
        "row_id",
        *(null_to_empty(name).alias(name) for name in _TRACKED_COLUMNS),
    )
    snapshots = last_per_key(keyed_customers, ["customer_reference", "batch_date"])

    customer_window = Window.partitionBy("customer_reference")
    date_window = customer_window.orderBy("batch_date")
    state = F.struct(*_TRACKED_COLUMNS)
    versions = (
        snapshots.withColumn(
            "changed", ~state.eqNullSafe(F.lag(state).over(date_window))
        )
        .withColumn("version_no", F.count_if("changed").over(date_window).cast("int"))
        .groupBy("customer_reference", "version_no", *_TRACKED_COLUMNS)
        .agg(F.min("batch_date").alias("valid_from"), F.count("*").alias("days_listed"))
    )
    valid_to = (
        F.lead("valid_from")
        .over(customer_window.orderBy("version_no"))
        .alias("valid_to")
    )
    return versions.select(
        "customer_reference",
        "version_no",
        *_TRACKED_COLUMNS,
        "valid_from",
        valid_to,
        "days_listed",
    )


def order_changes(orders: DataFrame) -> DataFrame:
    """Return one row for each later day on which an order is resent, and so counted again by the daily job.

    `change_kind` compares the order with its previous snapshot: 'rebooked' if the customer changed, else
    'status' if the normalized status changed, else 'none'. Each day's snapshot is the order's last row that day.
    """
    keyed_orders = orders.filter(F.col("order_reference") != "").select(
        "order_reference", "batch_date", "row_id", "customer_reference", "order_status"
    )
    snapshots = last_per_key(keyed_orders, ["order_reference", "batch_date"])
    date_window = Window.partitionBy("order_reference").orderBy("batch_date")
    previous = F.lag(F.struct("batch_date", "customer_reference", "order_status")).over(
        date_window
    )
    resent_orders = snapshots.withColumn("old", previous).filter(F.isnotnull("old"))
    change_kind = (
        F.when(F.col("old_customer") != F.col("new_customer"), "rebooked")
        .when(F.col("old_status") != F.col("new_status"), "status")
        .otherwise("none")
    )
    return resent_orders.select(
        "order_reference",
        "batch_date",
        F.col("old.batch_date").alias("previous_date"),
        F.col("old.customer_reference").alias("old_customer"),
        F.col("customer_reference").alias("new_customer"),
        fold("old.order_status").alias("old_status"),
        fold("order_status").alias("new_status"),
    ).withColumn("change_kind", change_kind)
