"""Daily job: validate and reconcile the input files, then store, export and publish the messages."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from http import HTTPStatus

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daytally.feed import FeedSource, FileProblem, FeedReadResult
from daytally.plans.messages import ERROR, SUMMARY, MessageLayout
from daytally.plans.ordering import number_messages
from daytally.plans.profiles import ALL_ORDERS, Profile, reconcile
from daytally.session import run_concurrently
from daytally.sinks.json_files import JsonArrays, JsonResults
from daytally.sinks.outbox import DAYS_PER_CHUNK, Outbox, generate_message_ids
from daytally.sinks.publish import SendCounts
from daytally.sinks.transports import Transport

log = logging.getLogger(__name__)

OK = "ok"
MISSING_FILE = "missing_file"
UNREADABLE_FILE = "unreadable_file"
INVALID_PRICE = "invalid_price"

# Maps each processed day to the order whose invalid price aborted it, or to None if it succeeded.
AbortedDays = dict[date, str | None]


@dataclass(frozen=True)
class DayStatus:
    """The result of processing one day. Counts include only messages that the broker accepted.

    If an invalid price aborted the day, `stopped_by` references an order with an invalid item price.
    """

    batch_date: date
    problems: Sequence[FileProblem] = ()
    stopped_by: str | None = None
    sent_over: str | None = None
    summaries_sent: int = 0
    errors_sent: int = 0

    @property
    def missing_files(self) -> list[str]:
        return [
            problem.file_name
            for problem in self.problems
            if problem.status == "missing"
        ]

    @property
    def outcome(self) -> str:
        if self.problems:
            return MISSING_FILE if self.missing_files else UNREADABLE_FILE
        return OK if self.stopped_by is None else INVALID_PRICE

    @property
    def status_code(self) -> int | None:
        """HTTP 200 if the day succeeded, otherwise None."""
        return HTTPStatus.OK.value if self.outcome == OK else None

    @property
    def reason(self) -> str:
        """The failure reason, or an empty string if the day succeeded."""
        if self.stopped_by is not None:
            return f"a price of order {self.stopped_by!r} is not a valid number"
        return "; ".join(map(str, self.problems))


class DailyJob:
    """Reconciles daily batches from `source` into `<output>/outbox`, `<output>/summaries` and `<output>/errors`.

    Rerunning a day overwrites and republishes its output. A day aborted by an invalid price is left with
    no output, while a day whose files cannot be read keeps any output from a previous run.
    """

    def __init__(
        self,
        source: FeedSource,
        output: str,
        *,
        profile: Profile = ALL_ORDERS,
        transport: Transport | None = None,
        write_json: bool = True,
        layout: MessageLayout | None = None,
        ordered: bool = False,
        page_size: int | None = None,
    ) -> None:
        """Configure the job. Options other than `profile` and `transport` control the output format.

        Args:
            layout: JSON field layout for messages and JSON Lines output. Defaults to the profile's layout.
            ordered: add a 1-based `seq` to each day's messages, at the cost of a second scan and a sort.
            page_size: write JSON arrays of this many entries instead of JSON Lines. Implies `ordered`.
        """
        self.source = source
        self.profile = profile
        self.transport = transport
        self.layout = layout or profile.layout
        self.ordered = ordered or page_size is not None
        self.outbox = Outbox(source.spark, f"{output}/outbox")
        self.json: JsonResults | JsonArrays | None = None
        if write_json and page_size is not None:
            self.json = JsonArrays(source.spark, output, page_size)
        elif write_json:
            extra_columns = {"seq": "bigint"} if ordered else None
            self.json = JsonResults(
                source.spark, output, self.layout, extra_columns, rebalance=False
            )

    def run(self, day: date | None = None) -> DayStatus:
        """Process a single day, defaulting to today."""
        return self.run_days([day or date.today()])[0]

    def run_days(
        self, days: Iterable[date], run_id: str | None = None
    ) -> list[DayStatus]:
        """Process multiple days in shared Spark jobs. A failed day publishes nothing and does not block the others.

        To resume a run, call this again with the same `run_id`. Days already stored keep their messages and ids.
        Runs with a `run_id` publish one day at a time, so completed days are not republished.
        """
        days = sorted(set(days))
        aborted_by = self._stored_by(run_id)
        read_result = self.source.intake([day for day in days if day not in aborted_by])
        if read_result.days:
            aborted_by = self._store(read_result, aborted_by, run_id)
        send_counts: SendCounts = Counter()
        if aborted_by:
            publish = partial(
                self._publish, list(aborted_by), day_by_day=run_id is not None
            )
            _, send_counts = run_concurrently(
                self.source.spark, partial(self._write_json, list(aborted_by)), publish
            )

        statuses = []
        for day in days:
            status = DayStatus(
                day, read_result.problems.get(day, ()), aborted_by.get(day)
            )
            if status.outcome != OK:
                log.warning("%s was not reconciled: %s", day, status.reason)
            elif self.transport:
                counts = {
                    "summaries_sent": send_counts[day, SUMMARY],
                    "errors_sent": send_counts[day, ERROR],
                }
                status = replace(status, sent_over=self.transport.name, **counts)
            statuses.append(status)
        return statuses

    def _store(
        self,
        read_result: FeedReadResult,
        previously_stored: AbortedDays,
        run_id: str | None,
    ) -> AbortedDays:
        """Reconcile the feed and commit messages and run metadata atomically, so they stay consistent after a crash."""
        with reconcile(read_result.feed, self.profile, traced=self.ordered) as result:
            aborted_by = (
                previously_stored
                | dict.fromkeys(read_result.days)
                | dict(result.stopped.collect())
            )
            messages = (
                number_messages(read_result.feed, self.profile, result)
                if self.ordered
                else result.messages
            )
            run = {
                "id": run_id,
                "stopped": {
                    day.isoformat(): order for day, order in aborted_by.items()
                },
            }
            ids = generate_message_ids() if self.ordered else None
            self.outbox.store(
                messages,
                read_result.days,
                self.layout,
                ids,
                {"run": run},
                rebalance=not self.ordered,
            )
        return aborted_by

    def _stored_by(self, run_id: str | None) -> AbortedDays:
        run = self.outbox.notes().get("run", {})
        if run_id is None or run.get("id") != run_id:
            return {}
        return {date.fromisoformat(day): order for day, order in run["stopped"].items()}

    def _write_json(self, days: list[date]) -> None:
        if self.json:
            self.json.write(self.outbox.read(days), days)

    def _publish(self, days: list[date], day_by_day: bool) -> SendCounts:
        if not self.transport:
            return Counter()
        return self.outbox.publish(
            self.transport, days, 1 if day_by_day else DAYS_PER_CHUNK
        )


def build_status_report(
    spark: SparkSession, statuses: Iterable[DayStatus]
) -> DataFrame:
    """Build a monitoring DataFrame with one status row per day."""
    schema = StructType.fromDDL(
        "batch_date date, outcome string, missing_files string, status_code int, sqs_send boolean, "
        "summaries_sent bigint, errors_sent bigint"
    )
    rows = [
        (
            status.batch_date,
            status.outcome,
            ",".join(status.missing_files),
            status.status_code,
            status.sent_over == "sqs",
            status.summaries_sent,
            status.errors_sent,
        )
        for status in statuses
    ]
    # Use Arrow: a plain list would make executors start a second pool of Python workers alongside the idle senders.
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)
