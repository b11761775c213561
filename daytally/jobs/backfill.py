"""Resumable backfill that reconciles a date range into tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import functions as F

from daytally.feed import FeedSource
from daytally.functions.amounts import TOTAL_TYPE
from daytally.jobs.daily import OK, DayStatus
from daytally.plans.messages import ERROR, SUMMARY
from daytally.plans.profiles import ALL_ORDERS, Profile, reconcile
from daytally.session import run_concurrently
from daytally.storage.table import Table

log = logging.getLogger(__name__)

_SUMMARIES_SCHEMA = f"batch_date date, customer_reference string, order_count bigint, total_price {TOTAL_TYPE}, attempt int"
_ERRORS_SCHEMA = "batch_date date, customer_reference string, order_reference string, message string, attempt int"


class Backfill:
    """Writes `<output>/summaries` and `<output>/errors`, partitioned by day. Rows record the `attempt` that wrote them."""

    def __init__(
        self, source: FeedSource, output: str, profile: Profile = ALL_ORDERS
    ) -> None:
        self._source = source
        self._profile = profile
        self.summaries = Table(
            source.spark, f"{output}/summaries", _SUMMARIES_SCHEMA, by_day="batch_date"
        )
        self.errors = Table(
            source.spark, f"{output}/errors", _ERRORS_SCHEMA, by_day="batch_date"
        )

    def outcomes(self) -> dict[date, str]:
        """Return the recorded `DayStatus.outcome` for each processed day. 'ok' means the day is complete."""
        recorded = self.summaries.notes().get("outcomes", {})
        return {date.fromisoformat(day): outcome for day, outcome in recorded.items()}

    def run(
        self, start_date: date, end_date: date, days_per_step: int = 31
    ) -> list[DayStatus]:
        """Run one backfill attempt over the source's days from `start_date` to `end_date` inclusive, oldest first.

        Completed days are skipped and failed days are retried. Outcomes are checkpointed after each step,
        once both tables are written. If a step is interrupted, the next attempt overwrites its days.
        """
        attempt = self.summaries.notes().get("attempts", 0) + 1
        self.summaries.annotate({"attempts": attempt})
        outcomes = self.outcomes()
        pending_days = [
            day
            for day in self._source.days()
            if start_date <= day <= end_date and outcomes.get(day) != OK
        ]
        statuses = []
        for step_days in batched(pending_days, days_per_step):
            statuses += self._run_step(step_days, attempt)
            outcomes |= {status.batch_date: status.outcome for status in statuses}
            self.summaries.annotate(
                {
                    "outcomes": {
                        day.isoformat(): outcome for day, outcome in outcomes.items()
                    }
                }
            )
        return statuses

    def _run_step(self, days: Sequence[date], attempt: int) -> list[DayStatus]:
        read_result = self._source.intake(days)
        with reconcile(read_result.feed, self._profile) as result:
            messages = result.messages.withColumn("attempt", F.lit(attempt))
            run_concurrently(
                self._source.spark,
                partial(
                    self.summaries.replace,
                    messages.filter(F.col("type") == SUMMARY),
                    read_result.days,
                ),
                partial(
                    self.errors.replace,
                    messages.filter(F.col("type") == ERROR),
                    read_result.days,
                ),
            )
            invalid_order_by_day = dict(result.stopped.collect())
        statuses = [
            DayStatus(
                day, read_result.problems.get(day, ()), invalid_order_by_day.get(day)
            )
            for day in days
        ]
        for status in statuses:
            if status.outcome != OK:
                log.warning(
                    "%s was not backfilled: %s", status.batch_date, status.reason
                )
        return statuses
