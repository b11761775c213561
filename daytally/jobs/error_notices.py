"""Publish only a feed's referential integrity errors, regardless of whether its prices are valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.feed import Feed
from daytally.operators.keyed import distinct_days
from daytally.operators.reshape import union_by_name
from daytally.plans.messages import ALL_ORDERS_LAYOUT, ERROR, to_typed_messages
from daytally.plans.validation import (
    REFERENTIAL_RULES,
    ValidationRule,
    find_errors_with_row_ids,
)
from daytally.sinks.outbox import Outbox


class ErrorNotices:
    """An error outbox whose message ids, `<rule>/<day>/<entity>/<row_id>`, identify the offending row.

    Unlike random ids, these are stable across recomputation, so consumers can deduplicate redeliveries
    and still distinguish errors with identical payloads.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: Sequence[ValidationRule] = REFERENTIAL_RULES,
    ) -> None:
        self._rules = rules
        self.outbox = Outbox(spark, f"{output}/outbox")

    def store(self, feed: Feed) -> None:
        """Overwrite the outbox errors for the feed's days. The feed's row ids must be numeric."""
        errors = union_by_name(
            find_errors_with_row_ids(feed, [rule]).withColumn(
                "message_id",
                F.concat_ws("/", "rule", "batch_date", F.lit(rule.entity), "row_id"),
            )
            for rule in self._rules
        )
        self.outbox.store(
            to_typed_messages(errors, ERROR),
            distinct_days(feed.batches()),
            ALL_ORDERS_LAYOUT,
            F.col("message_id"),
        )

    @staticmethod
    def trace(received_df: DataFrame) -> DataFrame:
        """Decode recorded messages that have no envelope, and extract each one's `source` entity and `row_id`."""
        id_parts = F.split("message_id", "/")
        return ALL_ORDERS_LAYOUT.decode(received_df, "payload").select(
            id_parts[2].alias("source"),
            id_parts[3].cast("bigint").alias("row_id"),
            "batch_date",
            "customer_reference",
            "order_reference",
            "message",
            "times_sent",
        )
