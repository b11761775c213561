"""Tests that a single-row incremental load does not shuffle or rewrite a job's stored data."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from daytally.jobs.standing import CustomerMaster, CustomerTotals, OrderBook
from daytally.reports.spend import compute_daily_summaries
from daytally.sources.tables import FeedTables
from daytally.storage import deltas
from daytally.storage.table import Table
from daytally.streaming.items import CustomerSpend
from daytally.streaming.messages import LatestSummaries
from tests.support import (
    DAY,
    append_part_file,
    collect_multiset,
    day,
    make_df,
    make_timestamp,
    count_shuffled_or_written_rows,
    settings,
)

STORED_ROW_COUNT = 500


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(spark):
    """Disable automatic broadcast joins, which would hide shuffles of the small stored tables used here."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def add_sales(folder, batch_date, count: int) -> None:
    start_id = (batch_date - DAY).days * STORED_ROW_COUNT
    append_part_file(
        folder,
        "daily_customers",
        [
            (start_id + n, batch_date, "1", "A", "B", f"c{n}", "Active")
            for n in range(count)
        ],
    )
    append_part_file(
        folder,
        "daily_orders",
        [
            (start_id + n, batch_date, "1", f"c{n}", "Shipped", f"o{n}", "0")
            for n in range(count)
        ],
    )
    append_part_file(
        folder,
        "daily_items",
        [
            (start_id + n, batch_date, str(start_id), f"o{n}", "jar", "1", "2")
            for n in range(count)
        ],
    )


@pytest.mark.parametrize(
    ("standing_type", "arguments"),
    [
        (
            CustomerTotals,
            lambda feed, batch_date: (compute_daily_summaries(feed), [batch_date]),
        ),
        (CustomerMaster, lambda feed, batch_date: (feed.customers,)),
        (OrderBook, lambda feed, batch_date: (feed.orders, feed.items)),
    ],
    ids=["totals", "master", "book"],
)
def test_merge_does_not_shuffle_or_rewrite_stored_rows(
    spark, tmp_path, standing_type, arguments
):
    add_sales(tmp_path, DAY, STORED_ROW_COUNT)
    add_sales(tmp_path, day(1), 1)
    target = standing_type(spark, str(tmp_path / "standing"))
    source = FeedTables(spark, str(tmp_path))

    def measure_merge(batch_date) -> int:
        return count_shuffled_or_written_rows(
            spark,
            partial(target.merge, *arguments(source.read([batch_date]), batch_date)),
        )

    assert measure_merge(DAY) > STORED_ROW_COUNT
    assert measure_merge(day(1)) < STORED_ROW_COUNT / 10
    assert target.read().count() == STORED_ROW_COUNT


@pytest.mark.parametrize("job_type", [CustomerSpend, LatestSummaries])
def test_micro_batch_does_not_shuffle_or_rewrite_stored_rows(spark, tmp_path, job_type):
    def add_summaries(hour: int, count: int) -> None:
        bodies = (
            f'{{"customer_reference": "c{n}", "orders": 1, "total_price": 2}}'
            for n in range(count)
        )
        append_part_file(
            tmp_path,
            "queue_messages",
            [
                (f"m{hour}-{n}", make_timestamp(hour), body)
                for n, body in enumerate(bodies)
            ],
        )

    add_sales(tmp_path, DAY, STORED_ROW_COUNT)
    add_summaries(0, STORED_ROW_COUNT)
    job, stream = job_type.over_tables(spark, str(tmp_path), str(tmp_path / "job"))
    job.catch_up(stream)
    append_part_file(
        tmp_path, "daily_items", [(STORED_ROW_COUNT, DAY, "2", "o0", "lid", "1", "1")]
    )
    add_summaries(1, 1)

    assert (
        0
        < count_shuffled_or_written_rows(spark, lambda: job.catch_up(stream))
        < STORED_ROW_COUNT / 10
    )
    assert job.read().count() == STORED_ROW_COUNT


@pytest.mark.parametrize("by_day", ["batch_date", None])
def test_automatic_delta_compaction_preserves_result(
    spark, tmp_path, monkeypatch, by_day
):
    monkeypatch.setattr(deltas, "MAX_DELTAS", 2)
    table = Table(spark, str(tmp_path), "batch_date date, total bigint", by_day=by_day)
    store = deltas.DeltaStore(
        table, lambda df: df.groupBy("batch_date").agg(F.sum("total").alias("total"))
    )
    stored_row_counts = []
    for amount in (1, 2, 4):
        store.append(
            make_df(spark, "batch_date date, total bigint", [(DAY, amount)] * 2)
        )
        stored_row_counts.append(table.read().count())
    assert stored_row_counts == [1, 2, 1]
    assert collect_multiset(store.read()) == {(DAY, 14): 1}
