"""Tests for the CLI commands, run in-process against local directories and a recording broker."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from daytally.cli import main
from daytally.plans.lines import matched_lines
from daytally.sinks.outbox import Outbox
from daytally.sinks.recording import CallLog
from daytally.sources.tables import read_feed
from daytally.storage.table import Table
from tests.support import (
    DAY,
    EDGE_BATCH,
    append_part_file,
    collect_multiset,
    day,
    make_timestamp,
    write_batch,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folders(tmp_path) -> list[str]:
    write_batch(tmp_path / "in", DAY, EDGE_BATCH)
    write_batch(tmp_path / "in", day(1), {"items": EDGE_BATCH["items"]})
    write_batch(tmp_path / "in" / "old", day(1), EDGE_BATCH)
    return ["--source", str(tmp_path / "in"), "--output", str(tmp_path / "out")]


def read_stdout_records(capsys) -> list[dict]:
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_dry_run_records_messages_without_marking_batch_as_sent(
    spark, tmp_path, folders, capsys
):
    assert (
        main(
            [
                "run",
                *folders,
                "--profile",
                "matched",
                "--date",
                "2024-02-28",
                "2024-02-29",
            ]
        )
        == 1
    )
    assert [
        (record["batch_date"], record["outcome"])
        for record in read_stdout_records(capsys)
    ] == [
        ("2024-02-28", "ok"),
        ("2024-02-29", "missing_file"),
    ]

    broker_args = [
        "--transport",
        "mqtt",
        "--broker",
        "localhost",
        "--pause",
        "0",
        "--error-topic",
        "faults",
    ]
    assert (
        main(
            [
                "publish",
                *folders[2:],
                *broker_args,
                "--record-to",
                str(tmp_path / "broker"),
            ]
        )
        == 0
    )
    assert read_stdout_records(capsys) == [{"messages_sent": 6}]
    messages_df = CallLog(spark, str(tmp_path / "broker")).messages()
    assert collect_multiset(messages_df, "destination") == {
        ("customer_messages",): 2,
        ("faults",): 4,
    }
    assert Outbox(spark, str(tmp_path / "out" / "outbox")).unsent_days() == [DAY]


def test_watch_processes_only_complete_batches(spark, tmp_path, folders):
    assert main(["watch", *folders, "--no-json"]) == 0
    assert collect_multiset(
        Outbox(spark, str(tmp_path / "out" / "outbox")).read(), "batch_date"
    ) == {(DAY,): 7}


def test_run_writes_paginated_json_and_publishes_compact_messages(
    spark, tmp_path, folders
):
    write_batch(
        tmp_path / "in",
        day(1),
        {entity: text.splitlines()[0] for entity, text in EDGE_BATCH.items()},
    )
    broker_args = [
        "--transport",
        "amqp",
        "--broker",
        "localhost",
        "--record-to",
        str(tmp_path / "broker"),
    ]
    assert (
        main(
            [
                "run",
                *folders,
                "--date",
                "2024-02-28",
                "2024-02-29",
                "--page-size",
                "2",
                "--compact",
                *broker_args,
            ]
        )
        == 0
    )

    def read_pages(table_name: str, batch_date) -> list[list[dict]]:
        [folder] = Table.open(spark, str(tmp_path / "out" / table_name)).folders(
            [batch_date]
        )
        part_files = sorted(Path(folder.removeprefix("file:")).glob("part-*"))
        return [
            json.loads(line)
            for part_file in part_files
            for line in part_file.read_text().splitlines()
        ]

    summaries = [
        {
            "type": "customer_message",
            "customer_reference": customer,
            "order_count": count,
            "total_price": spend,
        }
        for customer, count, spend in (("c1", 3, 11.5), ("c2", 1, 4), ("c3", 1, 0))
    ]
    orphan_error = {
        "customer_reference": None,
        "order_reference": "o9",
        "message": "Order reference not found in orders.",
    }
    unknown_customer_errors, orphan_item_errors = read_pages("errors", DAY)
    assert read_pages("summaries", DAY) == [summaries[:2], summaries[2:]]
    assert [error["order_reference"] for error in unknown_customer_errors] == [
        "o5",
        "o6",
    ]
    assert orphan_item_errors == [{"type": "error_message", **orphan_error}] * 2
    assert read_pages("summaries", day(1)) == read_pages("errors", day(1)) == [[]]
    payloads = collect_multiset(
        CallLog(spark, str(tmp_path / "broker")).messages(), "payload"
    )
    assert (
        payloads[
            '{"customer_reference":"c1","total_amount_spent":11.50,"number_of_orders":3}',
        ]
        == 1
    )
    assert (
        payloads[
            '{"customer_reference":null,"error_message":"Order reference not found in orders."}',
        ]
        == 2
    )


def test_ingest_and_joins_preserve_extra_columns(spark, tmp_path, folders):
    customers = 'address,customer_reference\n"1 Way\nTown",c2\n'
    items = "order_reference,a.b`,total_price\no3,x,4\n"
    write_batch(tmp_path / "in", DAY, {"customers": customers, "items": items})
    assert (
        main(
            [
                "ingest",
                *folders[:2],
                "--tables",
                str(tmp_path / "tables"),
                "--last",
                "2024-02-28",
            ]
        )
        == 0
    )
    [row] = matched_lines(
        read_feed(spark, str(tmp_path / "tables"), keep_extra=True)
    ).collect()
    assert (row.extra_x, row.extra_y, row.extra) == (
        {},
        {"a.b`": "x"},
        {"address": "1 Way\nTown"},
    )


def test_watch_buckets_and_ingest_buckets_write_output_tables(
    spark, tmp_path, folders, capsys
):
    assert (
        main(["watch-buckets", folders[1], "--output", str(tmp_path / "watched")]) == 0
    )
    assert (
        main(["ingest-buckets", folders[1], "--output", str(tmp_path / "loaded")]) == 1
    )
    assert read_stdout_records(capsys) == [{"failures": 2}]
    for table in ("watched/messages", "loaded/items"):
        assert collect_multiset(
            Table.open(spark, str(tmp_path / table)).read(), "bucket_name", "batch_date"
        ) == {("in", DAY): 7}


def test_audit_prints_daily_totals(spark, tmp_path, capsys):
    append_part_file(
        tmp_path,
        "sent_messages",
        [
            (1, make_timestamp(0), "a"),
            (2, make_timestamp(24), "a"),
            (3, make_timestamp(25), "a"),
        ],
    )
    append_part_file(
        tmp_path,
        "queue_messages",
        [("m1", make_timestamp(0), "a")] * 2 + [("m2", make_timestamp(24), "A")],
    )
    assert (
        main(
            [
                "audit",
                "--tables",
                str(tmp_path),
                "--output",
                str(tmp_path / "differences"),
            ]
        )
        == 1
    )
    totals = [tuple(record.values()) for record in read_stdout_records(capsys)]
    assert totals == [("2024-02-28", 1, 1, 0, 0), ("2024-02-29", 2, 1, 2, 1)]
    differences = collect_multiset(spark.read.parquet(str(tmp_path / "differences")))
    assert differences == {(day(1), "a", 2, 0, 2, 0): 1, (day(1), "A", 0, 1, 0, 1): 1}


def test_backfill_accepts_date_range(folders, capsys):
    assert main(["backfill", *folders, "--last", "2024-02-28"]) == 0
    assert [record["status_code"] for record in read_stdout_records(capsys)] == [200]


def test_query_writes_its_result(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "filter_negative",
                "--tables",
                str(data_dir / "sf0.001"),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() > 0


def test_merge_and_stream_read_ingested_tables(spark, tmp_path, folders, capsys):
    source_args = folders[:2]
    output_args = folders[2:]
    table_args = ["--tables", str(tmp_path / "tables")]
    assert main(["ingest", *source_args, *table_args, "--last", "2024-02-28"]) == 0
    assert (
        main(["merge", *table_args, *output_args, "--date", "2024-02-28", "--fold"])
        == 0
    )
    assert main(["stream", "customer-spend", *table_args, *output_args]) == 0

    totals_df = Table.open(
        spark, str(tmp_path / "out" / "customer-totals" / "totals")
    ).read()
    assert set(collect_multiset(totals_df, "customer_reference", "total_price")) == {
        ("c1", 11.5),
        ("c2", 4),
        ("c3", 0),
    }
    capsys.readouterr()
    assert main(["files", str(tmp_path / "out" / "summary")]) == 0
    assert (
        spark.read.parquet(
            *(record["address"] for record in read_stdout_records(capsys))
        ).count()
        == 5
    )


def test_publish_requires_broker(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["publish", "--output", str(tmp_path)])
    assert "--broker" in capsys.readouterr().err
