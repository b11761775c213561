"""End-to-end deployment test: read the input files, publish to the queue, and consume back into a table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.jobs.daily import DailyJob, DayStatus
from daytally.operators.reshape import union_by_name
from daytally.streaming.messages import Inbox

# The audit `type` for received messages that the job did not send.
FOREIGN = "foreign"


def run_round_trip(
    job: DailyJob, inbox: Inbox, days: Sequence[date], num_pollers: int = 8
) -> tuple[list[DayStatus], DataFrame]:
    """Process and publish `days`, drain the queue, and return the day statuses and the `delivery_audit` result.

    The job must publish to the inbox's queue. This empties the queue, so use one with no other consumers.
    """
    if job.transport is None:
        raise ValueError("A round trip needs a job that publishes.")
    statuses = job.run_days(days)
    inbox.drain(num_pollers)
    return statuses, delivery_audit(
        job.transport.route(job.outbox.read(days)), inbox.read()
    )


def delivery_audit(sent_df: DataFrame, received_df: DataFrame) -> DataFrame:
    """Count the `sent`, `received`, `missing` and `surplus` messages per message type.

    The broker assigns its own message ids, and identical errors can legitimately repeat, so the two sides
    are compared by occurrence counts of each sent `payload` and received `body`.
    """
    payload_counts = (
        union_by_name(
            [
                sent_df.select("payload", "type"),
                received_df.select(F.col("body").alias("payload")),
            ]
        )
        .groupBy("payload")
        .agg(
            F.max("type").alias("type"),
            F.count("type").alias("sent"),
            F.count_if(F.isnull("type")).alias("received"),
        )
    )
    count_diff = F.col("sent") - F.col("received")
    return payload_counts.groupBy(F.coalesce("type", F.lit(FOREIGN)).alias("type")).agg(
        F.sum("sent").alias("sent"),
        F.sum("received").alias("received"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("missing"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus"),
    )
