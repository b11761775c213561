"""Tests for file-triggered runs: corrections, outages and restarts. The invalid prices are synthetic."""

from __future__ import annotations

import time

import pytest
from pyspark.errors import PythonException, StreamingQueryException

from daytally.feed import ENTITIES
from daytally.functions.dates import file_name
from daytally.jobs.daily import DailyJob
from daytally.sinks import transports
from daytally.sinks.recording import CallLog
from daytally.sources.dated_files import DatedFiles
from daytally.sources.tables import stream_table
from daytally.streaming.arrivals import RunOnArrival
from daytally.streaming.watch import BucketWatcher, DailyFileWatcher
from tests.support import (
    DAY,
    EDGE_BATCH,
    PowerCut,
    append_part_file,
    collect_multiset,
    day,
    make_timestamp,
    power_cut,
    edge_batch_with_item,
    write_batch,
)

SQS_TRANSPORT = transports.sqs("results")


@pytest.fixture
def broker(spark, tmp_path):
    return CallLog(spark, str(tmp_path / "broker"))


@pytest.fixture
def job_through(spark, tmp_path):
    source = DatedFiles(spark, str(tmp_path / "in"))
    return lambda connect: DailyJob(
        source,
        str(tmp_path / "out"),
        transport=SQS_TRANSPORT.through(connect),
        write_json=False,
    )


def test_restart_during_publish_preserves_message_ids_and_skips_completed_days(
    spark, tmp_path, broker, job_through
):
    for batch_date in (DAY, day(1)):
        write_batch(tmp_path / "in", batch_date, EDGE_BATCH)
        append_part_file(
            tmp_path,
            "arrival_notices",
            [
                (0, make_timestamp(0), file_name(entity, batch_date))
                for entity in ENTITIES
            ],
        )
    notifications_df = stream_table(spark, str(tmp_path), "arrival_notices")

    with pytest.raises(StreamingQueryException, match="broker went down"):
        RunOnArrival(
            job_through(broker.with_outage_on(day(1))), str(tmp_path / "state")
        ).catch_up(notifications_df)
    RunOnArrival(job_through(broker.connect), str(tmp_path / "state")).catch_up(
        notifications_df
    )

    assert collect_multiset(broker.messages(), "batch_date", "times_sent") == {
        (DAY, 1): 7,
        (day(1), 2): 3,
        (day(1), 1): 4,
    }


def test_overwritten_file_recovers_failed_day_without_rerunning_others(
    tmp_path, broker, job_through
):
    write_batch(tmp_path / "in", DAY, edge_batch_with_item("8,o1,H,1,tbd"))
    write_batch(tmp_path / "in", day(1), EDGE_BATCH)
    watcher = DailyFileWatcher(
        job_through(broker.connect), str(tmp_path / "in"), str(tmp_path / "state")
    )
    watcher.look()
    assert collect_multiset(broker.messages(), "batch_date") == {(day(1),): 7}

    write_batch(
        tmp_path / "in", DAY, {"items": edge_batch_with_item("8,o1,H,1,2.5")["items"]}
    )
    query = watcher.keep_looking("1 second")
    while query.isActive and len(query.recentProgress) < 2:
        time.sleep(0.2)
    query.stop()

    assert query.exception() is None
    assert collect_multiset(broker.messages(), "batch_date", "times_sent") == {
        (DAY, 1): 7,
        (day(1), 1): 7,
    }


def test_watcher_reruns_only_changed_buckets_after_crash_or_outage(
    spark, tmp_path, broker
):
    def poll_once(connect=broker.connect) -> BucketWatcher:
        watcher = BucketWatcher(
            spark,
            [f"{tmp_path}/shops/*"],
            f"{tmp_path}/state",
            transport=SQS_TRANSPORT.through(connect),
        )
        watcher.look()
        return watcher

    shops = {
        "steady": EDGE_BATCH,
        "fixed": edge_batch_with_item("8,o1,H,1,tbd"),
        "emptied": EDGE_BATCH,
        "broken": EDGE_BATCH,
    }
    for name, batch in (shops | {"late": {"items": EDGE_BATCH["items"]}}).items():
        write_batch(tmp_path / "shops" / name, DAY, batch)
    poll_once()
    for name, items_csv in {
        "fixed": EDGE_BATCH["items"],
        "emptied": "order_reference,total_price",
        "broken": "id",
    }.items():
        write_batch(tmp_path / "shops" / name, DAY, {"items": items_csv})
    with power_cut("runs"), pytest.raises(PowerCut):
        poll_once()
    with pytest.raises(PythonException, match="broker went down"):
        poll_once(broker.with_outage_on(DAY))
    (tmp_path / "shops" / "steady" / "notes.csv").write_text("no batch file")
    watcher = poll_once()

    assert sorted(
        collect_multiset(
            watcher.runs.read(), "wave", "bucket_name", "outcome", "reason"
        ).elements()
    ) == [
        (1, "broken", "ok", None),
        (1, "emptied", "ok", None),
        (1, "fixed", "invalid_price", "order o1"),
        (1, "steady", "ok", None),
        (
            2,
            "broken",
            "unreadable",
            "items missing_columns order_reference,total_price",
        ),
        (2, "emptied", "ok", None),
        (2, "fixed", "ok", None),
    ]
    current_counts = {
        (1, "steady"): 7,
        (1, "broken"): 7,
        (2, "fixed"): 7,
        (2, "emptied"): 5,
    }
    assert collect_multiset(watcher.read(), "wave", "bucket_name") == current_counts
    assert collect_multiset(
        watcher.trace(broker.messages()), "wave", "bucket_name"
    ) == current_counts | {(1, "emptied"): 7}
