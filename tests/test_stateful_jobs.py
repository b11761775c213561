"""Tests for stateful batch jobs under crashes, reruns and late-arriving data. The invalid values are synthetic."""

from __future__ import annotations

import pytest

from daytally.feed import ENTITIES, FIELDS
from daytally.jobs.backfill import Backfill
from daytally.jobs.buckets import BucketJob
from daytally.jobs.ingest import ingest_days
from daytally.jobs.quarantine import QuarantinedSummary, TypedLoad
from daytally.jobs.standing import CustomerMaster, CustomerTotals, OrderBook
from daytally.sources.dated_files import DatedFiles
from daytally.sources.tables import read_feed
from daytally.sources.uploads import read_buckets
from tests.support import (
    DAY,
    EDGE_BATCH,
    PowerCut,
    collect_multiset,
    day,
    make_feed,
    make_df,
    to_money,
    power_cut,
    edge_batch_with_item,
    write_batch,
)


def test_backfill_reprocesses_only_incomplete_days(spark, tmp_path):
    for offset, batch in enumerate(
        [
            EDGE_BATCH,
            edge_batch_with_item("8,o1,H,1,tbd"),
            EDGE_BATCH,
            {"items": EDGE_BATCH["items"]},
        ]
    ):
        write_batch(tmp_path / "in", day(offset), batch)

    def make_backfill() -> Backfill:
        return Backfill(DatedFiles(spark, str(tmp_path / "in")), str(tmp_path / "out"))

    make_backfill().run(day(0), day(1))
    with power_cut("errors"), pytest.raises(PowerCut):
        make_backfill().run(day(2), day(3))
    assert make_backfill().outcomes() == {day(0): "ok", day(1): "invalid_price"}

    write_batch(tmp_path / "in", day(1), EDGE_BATCH)
    assert [status.batch_date for status in make_backfill().run(day(0), day(9))] == [
        day(1),
        day(2),
        day(3),
    ]
    assert make_backfill().outcomes() == {
        day(0): "ok",
        day(1): "ok",
        day(2): "ok",
        day(3): "missing_file",
    }
    expected_attempts = [(day(0), 1), (day(1), 3), (day(2), 3)]
    assert collect_multiset(
        make_backfill().summaries.read(), "batch_date", "attempt"
    ) == dict.fromkeys(expected_attempts, 3)
    assert collect_multiset(
        make_backfill().errors.read(), "batch_date", "attempt"
    ) == dict.fromkeys(expected_attempts, 4)

    dirs_before = make_backfill().summaries.folders() + make_backfill().errors.folders()
    make_backfill().run(day(0), day(9))
    assert (
        make_backfill().summaries.folders() + make_backfill().errors.folders()
        == dirs_before
    )


def test_customer_totals_merge_is_idempotent_and_applies_corrections(spark, tmp_path):
    totals = CustomerTotals(spark, str(tmp_path))

    def merge_day(batch_date, **spend_by_customer):
        schema = "batch_date date, customer_reference string, order_count bigint, total_price decimal(28,2)"
        totals.merge(
            make_df(
                spark,
                schema,
                [
                    (batch_date, customer, 1, to_money(amount))
                    for customer, amount in spend_by_customer.items()
                ],
            ),
            [batch_date],
        )

    merge_day(day(1), a=10, b=1)
    rows_before = collect_multiset(totals.read())
    with power_cut("totals"), pytest.raises(PowerCut):
        merge_day(day(0), a=5)
    assert collect_multiset(totals.read()) == rows_before

    merge_day(day(0), a=5)
    files_before = totals.read().inputFiles()
    merge_day(day(0), a=5)
    assert totals.read().inputFiles() == files_before
    assert sorted(collect_multiset(totals.read())) == [
        ("a", 2, 15, 2, day(0), day(1)),
        ("b", 1, 1, 1, day(1), day(1)),
    ]

    with power_cut("totals"), pytest.raises(PowerCut):
        merge_day(day(1), a=20)
    merge_day(day(1), a=20)
    assert sorted(collect_multiset(totals.read())) == [("a", 2, 25, 2, day(0), day(1))]
    merge_day(day(1))
    assert sorted(collect_multiset(totals.read())) == [("a", 1, 5, 1, day(0), day(0))]


def test_late_or_duplicate_customer_file_does_not_overwrite_newer_values(
    spark, tmp_path
):
    master = CustomerMaster(spark, str(tmp_path))
    newer = {
        day(5): {"customers": "customer_reference,status\na,first\na,last\n,blank"}
    }
    older = {
        day(0): {"customers": "customer_reference,status,id\nb,old,1\nb,old,1\na,old,2"}
    }
    for batches in (newer, older, older):
        master.merge(make_feed(spark, batches).customers)
    assert collect_multiset(
        master.read(), "customer_reference", "id", "status", "first_date", "last_date"
    ) == {
        ("a", None, "last", day(0), day(5)): 1,
        ("b", "1", "old", day(0), day(0)): 1,
    }


def test_order_book_retains_early_items_and_deduplicates_lines(spark, tmp_path):
    order_book = OrderBook(spark, str(tmp_path))

    def merge_day(batch_date, orders_csv, items_csv):
        batch = {
            "orders": "order_reference,customer_reference\n" + orders_csv,
            "items": "id,order_reference,total_price\n" + items_csv,
        }
        feed = make_feed(spark, {batch_date: batch})
        order_book.merge(feed.orders, feed.items)

    merge_day(day(0), "", "1,o1,10\n1,o1,10")
    assert order_book.read().count() == 0
    with power_cut("book"), pytest.raises(PowerCut):
        merge_day(day(2), "o1,rebooked", "1,o1,10\n2,o1,5")
    merge_day(day(2), "o1,rebooked", "1,o1,10\n2,o1,5")
    merge_day(day(1), "o1,first", "2,o1,5\n3,o1,tbd")
    assert collect_multiset(order_book.read()) == {
        ("o1", "rebooked", None, day(2), 3, 15): 1
    }


def test_typed_load_quarantines_raw_text_and_rerun_overwrites_its_partitions(
    spark, tmp_path
):
    job = TypedLoad(spark, str(tmp_path))

    def load_batches(batches):
        feed = make_feed(spark, batches)
        job.run({entity: feed.entity(entity) for entity in ENTITIES})

    load_batches({DAY: edge_batch_with_item("8,o1,H,2 pcs,$5"), day(1): EDGE_BATCH})
    [invalid_row] = job.quarantine.read().collect()
    assert (invalid_row.id, invalid_row.bad_columns) == (8, "quantity,total_price")
    assert invalid_row.raw == dict(
        zip(FIELDS["items"], ["8", "o1", "H", "2 pcs", "$5"], strict=True)
    )

    load_batches({DAY: edge_batch_with_item("8,o1,H,2,5")})
    assert job.quarantine.read().count() == 0
    assert collect_multiset(job.tables["items"].read(), "batch_date") == {
        (DAY,): 8,
        (day(1),): 7,
    }
    assert (8, DAY, 8, "o1", "H", 2, 5) in collect_multiset(job.tables["items"].read())


def test_invalid_price_is_quarantined_once_and_only_for_matched_items(spark, tmp_path):
    job = QuarantinedSummary(spark, str(tmp_path))
    job.run(
        make_feed(
            spark,
            {
                DAY: edge_batch_with_item(
                    "8,o3,met twice,1,12 net\n9,o5,unlisted,1,x\n10,o9,orphan,1,x"
                )
            },
        )
    )
    assert collect_multiset(job.quarantine.read(), "item_name", "total_price") == {
        ("met twice", "12 net"): 1
    }
    assert set(
        collect_multiset(job.summaries.read(), "customer_reference", "invalid_prices")
    ) == {("c1", 1), ("c2", 1), ("c3", 0)}


def test_failed_bucket_is_reported_without_blocking_other_buckets(spark, tmp_path):
    shops = {
        "good": EDGE_BATCH,
        "priced": edge_batch_with_item("8,o1,H,1,tbd"),
        "broken": {
            "customers": "customer_reference\né".encode("latin-1"),
            "orders": "id\n1",
        },
    }
    for name, batch in shops.items():
        write_batch(tmp_path / "shops" / name, DAY, batch)
    job = BucketJob(spark, str(tmp_path / "out"))

    job.run(read_buckets(spark, [f"{tmp_path}/shops/*"]))

    message_counts = collect_multiset(job.json.read(), "bucket_name", "type")
    assert message_counts == {
        ("good", "customer_message"): 3,
        ("good", "error_message"): 4,
    }
    assert set(collect_multiset(job.failures.read())) == {
        ("priced", DAY, "invalid_price", None, None, "o1"),
        ("broken", DAY, "undecodable", "customers_28022024.csv", None, None),
        (
            "broken",
            DAY,
            "missing_columns",
            "orders_28022024.csv",
            "customer_reference,order_reference",
            None,
        ),
        ("broken", DAY, "missing", "items_28022024.csv", None, None),
    }


def test_ingest_loads_each_readable_day_once_with_row_ids_in_file_order(
    spark, tmp_path
):
    for offset, batch in enumerate(
        [EDGE_BATCH, EDGE_BATCH, {"items": EDGE_BATCH["items"]}]
    ):
        write_batch(tmp_path / "in", day(offset), batch)
    source = DatedFiles(spark, str(tmp_path / "in"))
    tables_dir = str(tmp_path / "tables")

    ingest_days(source, tables_dir, [day(1)])
    statuses = ingest_days(source, tables_dir, source.days())

    assert [status.outcome for status in statuses] == ["ok", "ok", "missing_file"]
    items = sorted(read_feed(spark, tables_dir).items.collect())
    assert [(row.batch_date, row.id) for row in items] == [
        (day(n), str(line)) for n in (0, 1) for line in range(1, 8)
    ]
    assert len({row.row_id for row in items}) == 14
