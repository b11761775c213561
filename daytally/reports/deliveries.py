"""Reconciliation of the messages a publisher sent against those the consumer stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.dates import utc_date
from daytally.operators.reshape import union_by_name
from daytally.session import materialize

_COUNTS = ("sent_count", "stored_count", "missing_count", "surplus_count")


class DeliveryAudit:
    """Compares a send log with the consumer's deliveries. Both inputs have `sent_at` and `body` columns.

    The inputs share no ID, and identical error messages can legitimately repeat, so they are compared by
    message count per exact body and UTC date. Deliveries are deduplicated by `message_id`.
    """

    def __init__(self, sends: DataFrame, deliveries: DataFrame) -> None:
        message_key = [utc_date("sent_at").alias("sent_date"), "body"]
        stored_messages = deliveries.select(*message_key, "message_id").distinct()
        is_send = F.isnull("message_id")
        counts = (
            union_by_name([sends.select(*message_key), stored_messages])
            .groupBy("sent_date", "body")
            .agg(
                F.count_if(is_send).alias("sent_count"),
                F.count_if(~is_send).alias("stored_count"),
            )
        )
        count_diff = F.col("sent_count") - F.col("stored_count")
        discrepancy_columns = {
            # Messages with matching counts only contribute to the totals, so their body can be dropped.
            "body": F.when(count_diff != 0, F.col("body")),
            "missing_count": F.greatest(count_diff, F.lit(0)),
            "surplus_count": F.greatest(-count_diff, F.lit(0)),
        }
        self._counts = materialize(counts.withColumns(discrepancy_columns))

    def differences(self) -> DataFrame:
        """Return each `sent_date` and `body` whose counts differ, with the missing and surplus counts."""
        return self._counts.filter(F.col("sent_count") != F.col("stored_count"))

    def daily_totals(self) -> DataFrame:
        """Sum the sent, stored, missing and surplus counts per `sent_date`, including dates with no discrepancy."""
        return self._counts.groupBy("sent_date").agg(
            *(F.sum(name).alias(name) for name in _COUNTS)
        )
