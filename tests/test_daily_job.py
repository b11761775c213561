"""End-to-end tests of the daily job, from CSV input to JSON output and a fake broker, with hand-computed results."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from daytally.jobs.daily import DailyJob, DayStatus, build_status_report
from daytally.plans.messages import ERROR, SUMMARY
from daytally.plans.profiles import ALL_ORDERS, ITEM_DRIVEN, MATCHED, reconcile
from daytally.sinks import transports
from daytally.sinks.recording import CallLog
from daytally.sources.dated_files import DatedFiles
from tests.support import (
    DAY,
    EDGE_BATCH,
    collect_multiset,
    day,
    make_feed,
    get_physical_plan,
    edge_batch_with_item,
    write_batch,
)

ERROR_FIELDS = ["type", "customer_reference", "order_reference", "message"]
ATTRIBUTED_SPEND = {"c1": 7.5, "c2": 4, "c9": 7, "": 1.25, "undefined": 2}
REFERENTIAL_ERRORS = [
    ("c9", "o5", "Customer reference not found in customers."),
    ("", "o6", "Customer reference not found in customers."),
    (None, "o9", "Order reference not found in orders."),
    (None, "o9", "Order reference not found in orders."),
]
ITEM_ERRORS = [
    (None, "o1", "Total price should not be negative."),
    (None, "o9", "Total price should not be negative."),
    (None, "o6", "Customer reference is undefined."),
    (None, "o9", "Customer reference is undefined."),
    (None, "o9", "Customer reference is undefined."),
]


def read_output_records(job: DailyJob, message_type: str) -> list[dict]:
    folders = (
        Path(folder.removeprefix("file:"))
        for folder in job.json.tables[message_type].folders()
    )
    part_files = (
        part_file for folder in folders for part_file in folder.glob("*.json")
    )
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]


@pytest.mark.parametrize(
    ("profile", "fields", "summaries", "errors"),
    [
        (
            ALL_ORDERS,
            ["type", "customer_reference", "orders", "total_price"],
            [(SUMMARY, "c1", 3, 11.5), (SUMMARY, "c2", 1, 4), (SUMMARY, "c3", 1, 0)],
            REFERENTIAL_ERRORS,
        ),
        (
            MATCHED,
            ["customer_reference", "order_reference", "total_price", "type"],
            [("c1", 2, 23, SUMMARY), ("c2", 1, 4, SUMMARY)],
            REFERENTIAL_ERRORS,
        ),
        (
            ITEM_DRIVEN,
            ["customer_reference", "order_count", "total_price", "type"],
            [
                (customer, 1, spend, SUMMARY)
                for customer, spend in ATTRIBUTED_SPEND.items()
            ],
            ITEM_ERRORS,
        ),
    ],
    ids=["all_orders", "matched", "item_driven"],
)
def test_each_profile_writes_and_publishes_expected_records(
    spark, tmp_path, profile, fields, summaries, errors
):
    write_batch(tmp_path / "in", date.today(), EDGE_BATCH)
    broker = CallLog(spark, str(tmp_path / "broker"))
    transport = transports.amqp("localhost").through(broker.connect)
    job = DailyJob(
        DatedFiles(spark, str(tmp_path / "in")),
        str(tmp_path / "out"),
        profile=profile,
        transport=transport,
    )

    status = job.run()

    assert (status.status_code, status.summaries_sent, status.errors_sent) == (
        200,
        len(summaries),
        len(errors),
    )
    written_summaries = read_output_records(job, SUMMARY)
    written_errors = read_output_records(job, ERROR)
    assert all(list(record) == fields for record in written_summaries)
    assert all(list(record) == ERROR_FIELDS for record in written_errors)
    written = Counter(
        tuple(record.values()) for record in written_summaries + written_errors
    )
    assert written == Counter(summaries + [(ERROR, *error) for error in errors])
    assert (
        Counter(
            tuple(json.loads(row.payload).values())
            for row in broker.messages().collect()
        )
        == written
    )


@pytest.mark.parametrize(
    ("profile", "stopped"), [(ALL_ORDERS, [0, 1]), (MATCHED, [1, 3]), (ITEM_DRIVEN, [])]
)
def test_invalid_prices_fail_batch_depending_on_profile(spark, profile, stopped):
    lines = [
        "8,o1,summed,1,",
        "8,o1,summed,1,12 net",
        "8,o5,not summed,1,",
        "8,o5,not summed,1,12 net",
    ]
    feed = make_feed(
        spark,
        {day(offset): edge_batch_with_item(line) for offset, line in enumerate(lines)},
    )
    with reconcile(feed, profile) as result:
        assert set(collect_multiset(result.stopped)) == {
            (day(offset), lines[offset].split(",")[1]) for offset in stopped
        }
        assert set(collect_multiset(result.messages, "batch_date")) == {
            (day(n),) for n in range(4) if n not in stopped
        }


def test_failed_batch_publishes_nothing_and_does_not_block_other_batches(
    spark, tmp_path, caplog
):
    only_orders = {"orders": EDGE_BATCH["orders"]}
    no_prices = {**EDGE_BATCH, "items": "id\n1\n"}
    batches = [EDGE_BATCH, edge_batch_with_item("8,o1,H,1,tbd"), only_orders, no_prices]
    for offset, batch in enumerate(batches):
        write_batch(tmp_path / "in", day(offset), batch)
    broker = CallLog(spark, str(tmp_path / "broker"))
    transport = transports.sqs("results").through(broker.connect)
    source = DatedFiles(spark, str(tmp_path / "in"))
    job = DailyJob(source, str(tmp_path / "out"), transport=transport, write_json=False)

    statuses = job.run_days(map(day, range(4)))

    assert sorted(collect_multiset(build_status_report(spark, statuses))) == [
        (day(0), "ok", "", 200, True, 3, 4),
        (day(1), "invalid_price", "", None, False, 0, 0),
        (
            day(2),
            "missing_file",
            "customers_01032024.csv,items_01032024.csv",
            None,
            False,
            0,
            0,
        ),
        (day(3), "unreadable_file", "", None, False, 0, 0),
    ]
    assert collect_multiset(broker.messages(), "batch_date") == {(day(0),): 7}
    assert "items_02032024.csv lacks order_reference, total_price" in caplog.text
    assert "2024-02-29 was not reconciled: a price of order 'o1'" in caplog.text
    assert not (tmp_path / "out" / "summaries").exists()


@pytest.mark.parametrize("days", [0, 3])
def test_status_report_does_not_require_python_workers(spark, days):
    report_df = build_status_report(
        spark,
        (DayStatus(day(n), sent_over="sqs", errors_sent=2**40) for n in range(days)),
    )

    assert get_physical_plan(report_df).startswith("LocalTableScan")
    assert collect_multiset(report_df) == {
        (day(n), "ok", "", 200, True, 0, 2**40): 1 for n in range(days)
    }


def test_rerun_overwrites_only_partitions_with_readable_input(spark, tmp_path):
    batch_dates = [day(offset) for offset in range(4)]
    for batch_date in batch_dates:
        write_batch(tmp_path / "in", batch_date, EDGE_BATCH)
    job = DailyJob(DatedFiles(spark, str(tmp_path / "in")), str(tmp_path / "out"))
    job.run_days(batch_dates)

    write_batch(tmp_path / "in", DAY, edge_batch_with_item("8,lost,H,1,1"))
    write_batch(tmp_path / "in", day(1), edge_batch_with_item("8,o1,H,1,tbd"))
    write_batch(tmp_path / "in", day(2), {"items": ""})
    job.run_days(batch_dates[:3])

    assert collect_multiset(job.json.read(), "batch_date") == {
        (DAY,): 8,
        (day(2),): 7,
        (day(3),): 7,
    }


@pytest.mark.parametrize(
    ("profile", "customers", "orders"),
    [
        (ALL_ORDERS, ["c3", "c1", "c2"], ["o5", "o6", "o9", "o9", "a"]),
        (MATCHED, ["c1", "c2", "c3"], ["o5", "o6", "o9", "o9", "a"]),
        (
            ITEM_DRIVEN,
            ["c1", "c2", "c9", "", "undefined", "c3"],
            ["o1", "o9", "o6", "o9", "o9", "a"],
        ),
    ],
    ids=["all_orders", "matched", "item_driven"],
)
def test_ordered_run_sequences_summaries_before_errors(
    spark, tmp_path, profile, customers, orders
):
    orders_csv = EDGE_BATCH["orders"].replace("\n", "\n0,c3,Delivered,o0,0\n", 1)
    write_batch(
        tmp_path / "in",
        DAY,
        {**edge_batch_with_item("8,a,H,1,1\n9,o0,I,1,1"), "orders": orders_csv},
    )
    job = DailyJob(
        DatedFiles(spark, str(tmp_path / "in")),
        str(tmp_path / "out"),
        profile=profile,
        ordered=True,
    )

    job.run(DAY)

    references_by_seq = {
        record["seq"]: record["customer_reference"]
        for record in read_output_records(job, SUMMARY)
    }
    references_by_seq |= {
        record["seq"]: record["order_reference"]
        for record in read_output_records(job, ERROR)
    }
    assert references_by_seq == dict(enumerate(customers + orders, start=1))
    assert all(
        row.message_id.endswith(f"/{row.seq}") for row in job.outbox.read().collect()
    )
