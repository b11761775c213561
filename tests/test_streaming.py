"""Check that streams restarted after a crash in one of several micro-batches match an uninterrupted run."""

from __future__ import annotations

import shutil
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from daytally.functions.dates import file_name
from daytally.jobs.daily import DailyJob
from daytally.jobs.round_trip import delivery_audit, run_round_trip
from daytally.queries import streams
from daytally.session import ship_package_with_tasks
from daytally.sinks import transports
from daytally.sinks.recording import CallLog
from daytally.sources.dated_files import DatedFiles
from daytally.sources.queue import Queue
from daytally.sources.tables import read_table, stream_table
from daytally.streaming.arrivals import RunOnArrival
from daytally.streaming.corrections import BucketErrorReports
from daytally.streaming.items import CustomerSpend, OrderItemMatch
from daytally.streaming.messages import (
    DecodedMessages,
    HourlyErrorCounts,
    Inbox,
    LatestSummaries,
)
from tests.support import (
    DAY,
    EDGE_BATCH,
    FolderQueue,
    append_part_file,
    assert_matches_sql,
    collect_multiset,
    make_df,
    make_timestamp,
    power_cut,
    edge_batch_with_item,
    write_batch,
)


@pytest.mark.parametrize(
    ("job_type", "tables", "stop_before", "sql"),
    [
        (
            DecodedMessages,
            ["queue_messages"],
            "errors",
            streams.STREAM_DECODE_MESSAGES_SQL,
        ),
        (
            LatestSummaries,
            ["queue_messages"],
            "seen",
            streams.STREAM_LATEST_SUMMARIES_SQL,
        ),
        (
            HourlyErrorCounts,
            ["queue_messages"],
            "result",
            streams.STREAM_ERROR_COUNTS_SQL,
        ),
        (CustomerSpend, ["daily_items"], "counted", streams.STREAM_CUSTOMER_SPEND_SQL),
        (
            OrderItemMatch,
            ["daily_orders", "daily_items"],
            "orders",
            streams.STREAM_ORDER_ITEM_MATCH_SQL,
        ),
        (
            BucketErrorReports,
            ["bucket_uploads"],
            "reports",
            streams.STREAM_BUCKET_CORRECTIONS_SQL,
        ),
    ],
    ids=["decoded", "latest", "error_counts", "spend", "match", "corrections"],
)
def test_restart_causes_no_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, job_type, tables, stop_before, sql
):
    def copy_part_files(part_no: int) -> None:
        for table in tables:
            (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            shutil.copy(
                awkward_dir / f"{table}.parquet" / f"part-{part_no}.parquet",
                tmp_path / f"{table}.parquet",
            )

    def restart_job():
        orders_or_spark = (
            read_table(spark, str(awkward_dir), "daily_orders")
            if job_type is CustomerSpend
            else spark
        )
        job = job_type(orders_or_spark, str(tmp_path / "job"))
        sources = [stream_table(spark, str(tmp_path), table) for table in tables]
        job.catch_up(job.both(*sources) if len(sources) == 2 else sources[0])
        return job

    copy_part_files(0)
    restart_job()
    copy_part_files(1)
    with power_cut(stop_before), pytest.raises(
        StreamingQueryException, match="PowerCut"
    ):
        restart_job()
    assert_matches_sql(restart_job().read(), sql, awkward_dir)


def test_day_runs_on_last_file_notification_and_reruns_after_correction(
    spark, tmp_path
):
    write_batch(tmp_path / "in", DAY, EDGE_BATCH)

    def notify_and_run(*entities: str) -> int:
        append_part_file(
            tmp_path,
            "arrival_notices",
            [(0, make_timestamp(900), file_name(entity, DAY)) for entity in entities],
        )
        job = DailyJob(
            DatedFiles(spark, str(tmp_path / "in")),
            str(tmp_path / "out"),
            write_json=False,
        )
        RunOnArrival(job, str(tmp_path / "state")).catch_up(
            stream_table(spark, str(tmp_path), "arrival_notices")
        )
        return job.outbox.read().count()

    assert notify_and_run("items", "orders", "orders", "Customers") == 0
    assert notify_and_run("customers") == 7
    write_batch(tmp_path / "in", DAY, edge_batch_with_item("8,lost,H,1,1"))
    assert notify_and_run("items") == 8


def test_overwrite_replaces_or_retracts_only_affected_report(spark, tmp_path):
    job = BucketErrorReports(spark, str(tmp_path / "job"))

    def upload_files(hour: int, files: list[tuple[str, str, str]]):
        rows = [
            (
                hour * 100 + n,
                bucket,
                file_name(entity, DAY),
                make_timestamp(hour),
                text.encode(),
            )
            for n, (bucket, entity, text) in enumerate(files)
        ]
        append_part_file(tmp_path, "bucket_uploads", rows)

    upload_files(
        5,
        [
            (bucket, entity, text)
            for bucket in "abc"
            for entity, text in EDGE_BATCH.items()
        ],
    )
    job.catch_up(stream_table(spark, str(tmp_path), "bucket_uploads"))
    assert collect_multiset(job.read(), "bucket_name") == {
        ("a",): 4,
        ("b",): 4,
        ("c",): 4,
    }

    upload_files(
        6, [("a", "items", "order_reference,total_price\n"), ("b", "items", "")]
    )
    upload_files(4, [("c", "items", "")])
    job.catch_up(stream_table(spark, str(tmp_path), "bucket_uploads"))
    assert collect_multiset(job.read(), "bucket_name") == {("a",): 2, ("c",): 4}


def test_messages_are_stored_before_deletion_from_queue(spark, tmp_path):
    call_log = CallLog(spark, str(tmp_path / "deletes"))
    inbox = Inbox(spark, str(tmp_path / "inbox"), Queue("results", call_log.connect))
    append_part_file(
        tmp_path,
        "queue_messages",
        [("m1", make_timestamp(0), "same"), ("m2", make_timestamp(0), "same")],
    )
    deliveries_df = stream_table(spark, str(tmp_path), "queue_messages").withColumn(
        "receipt", F.col("message_id")
    )

    with power_cut("messages"), pytest.raises(
        StreamingQueryException, match="PowerCut"
    ):
        inbox.catch_up(deliveries_df)
    assert call_log.calls().count() == 0

    append_part_file(tmp_path, "queue_messages", [("m1", make_timestamp(0), "same")])
    inbox.catch_up(deliveries_df)
    assert collect_multiset(inbox.read(), "message_id", "body") == {
        ("m1", "same"): 1,
        ("m2", "same"): 1,
    }
    assert collect_multiset(
        call_log.calls().filter("action = 'delete'"), "message_id"
    ) == {("m1",): 2, ("m2",): 1}


def test_concurrent_pollers_drain_live_queue_and_tolerate_empty_polls(spark, tmp_path):
    ship_package_with_tasks(__name__)
    for i in range(45):
        (tmp_path / f"m{i}.waiting").write_text(f"body {i}")
    queue = Queue("results", partial(FolderQueue, tmp_path), poll_seconds=0)
    inbox = Inbox(spark, str(tmp_path / "inbox"), queue)

    inbox.drain(pollers=3)
    assert inbox.table.version() == 2
    (tmp_path / "m45.waiting").write_text("body 45")
    inbox.drain(pollers=3)

    stored_messages = collect_multiset(inbox.read(), "message_id", "body", "outbox_id")
    assert stored_messages == {
        (f"m{n}", f"body {n}", f"sent as m{n}"): 1 for n in range(46)
    }
    assert len(list(tmp_path.glob("*.deleted"))) == 46


def test_round_trip_receives_all_sent_messages(spark, tmp_path):
    ship_package_with_tasks(__name__)
    write_batch(tmp_path / "in", DAY, EDGE_BATCH)
    (tmp_path / "stray.waiting").write_text("left over from another sender")
    connect = partial(FolderQueue, tmp_path)
    transport = transports.sqs("results").through(connect)
    job = DailyJob(
        DatedFiles(spark, str(tmp_path / "in")),
        str(tmp_path / "out"),
        transport=transport,
    )

    [status], audit_df = run_round_trip(
        job, Inbox(spark, str(tmp_path / "inbox"), Queue("results", connect)), [DAY], 2
    )

    assert status.status_code == 200
    assert set(collect_multiset(audit_df)) == {
        ("customer_message", 3, 3, 0, 0),
        ("error_message", 4, 4, 0, 0),
        ("foreign", 0, 1, 0, 1),
    }
    assert len(list(tmp_path.glob("*.deleted"))) == 8


def test_audit_does_not_offset_lost_message_with_duplicate_delivery(spark):
    sent_df = make_df(
        spark,
        "type string, payload string",
        [("error", "a"), ("error", "a"), ("error", "b")],
    )
    received_df = make_df(spark, "body string", zip("abb"))
    assert collect_multiset(delivery_audit(sent_df, received_df)) == {
        ("error", 3, 3, 1, 1): 1
    }
