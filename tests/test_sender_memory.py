"""Check that a sender task buffers only a few thousand messages, regardless of volume. Messages are synthetic."""

from __future__ import annotations

import tracemalloc
import weakref
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from daytally.sinks import transports
from daytally.sinks.publish import _send_partition
from daytally.sinks.recording import RecordingClient

MAX_MEMORY_BYTES = 8 * 2**20
BATCH_DATES = ["2024-02-28", "2024-02-29"]


def send(
    log_dir: Path, transport: transports.Transport, num_messages: int, width: int = 150
) -> tuple[int, Counter]:
    """Run one sender task and return its peak Python memory usage in bytes and its message counts by day."""

    def generate_batches():
        for start in range(0, num_messages, 100):
            ids = [f"{i:036}" for i in range(start, start + 100)]
            yield pa.record_batch(
                {
                    "message_id": ids,
                    "batch_date": BATCH_DATES * 50,
                    "payload": ["x" * width] * 100,
                }
            )

    # Warm up Arrow so that its lazy imports are excluded from the measurement.
    next(generate_batches())
    counts = Counter()
    tracemalloc.start()
    try:
        for batch_counts in _send_partition(
            transport.through(lambda: RecordingClient(log_dir.as_uri())),
            "out",
            generate_batches(),
        ):
            counts.update(dict(zip(*batch_counts.to_pydict().values(), strict=True)))
        return tracemalloc.get_traced_memory()[1], counts
    finally:
        tracemalloc.stop()


def test_long_sqs_run_is_recorded_within_memory_limit(tmp_path):
    peak_bytes, _ = send(tmp_path, transports.sqs("results"), 40_000)
    assert peak_bytes < MAX_MEMORY_BYTES
    assert sorted(
        map(int, pq.read_table(tmp_path)["message_id"].drop_null().to_pylist())
    ) == list(range(40_000))


def test_counts_match_recorded_sends_across_multiple_files(tmp_path):
    peak_bytes, counts = send(tmp_path, transports.sqs("results"), 210_000)
    assert peak_bytes < MAX_MEMORY_BYTES
    assert len(list(tmp_path.iterdir())) == 2
    recorded_counts = Counter(
        pq.read_table(tmp_path)["batch_date"].drop_null().to_pylist()
    )
    assert counts == recorded_counts == dict.fromkeys(BATCH_DATES, 105_000)


def test_long_mqtt_run_preserves_order_and_disconnects_last(tmp_path):
    peak_bytes, _ = send(tmp_path, transports.mqtt("localhost", pause=0), 40_000)
    assert peak_bytes < MAX_MEMORY_BYTES
    calls = pq.read_table(tmp_path).sort_by("call_no")
    assert calls["action"].to_pylist() == ["send"] * 40_000 + ["close"]
    assert list(map(int, calls["message_id"].drop_null().to_pylist())) == list(
        range(40_000)
    )


def test_large_mqtt_payloads_stay_within_memory_limit(tmp_path):
    peak_bytes, _ = send(
        tmp_path, transports.mqtt("localhost", pause=0), 4_000, width=10_000
    )
    assert peak_bytes < MAX_MEMORY_BYTES
    assert (
        pq.read_table(tmp_path)["payload"].drop_null().to_pylist()
        == ["x" * 10_000] * 4_000
    )


def test_large_batch_of_wide_messages_is_deserialized_in_chunks(tmp_path):
    # A single non-BMP character makes Python store the whole string at four bytes per character.
    payloads = [f"{i}\N{SHOPPING TROLLEY}{'x' * 500}" for i in range(9_950)]
    ids = list(map(str, range(9_950)))
    batch = pa.record_batch(
        {"message_id": ids, "batch_date": BATCH_DATES * 4_975, "payload": payloads}
    )
    transport = transports.mqtt("localhost", pause=0).through(
        lambda: RecordingClient(tmp_path.as_uri())
    )

    tracemalloc.start()
    try:
        list(_send_partition(transport, "out", iter([batch])))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()

    assert peak_bytes < MAX_MEMORY_BYTES
    sends = pq.read_table(tmp_path).drop_null().to_pydict()
    assert (sends["message_id"], sends["payload"]) == (ids, payloads)
    assert list(Counter(sends["call_no"]).values()) == [100] * 99 + [50]


def test_previous_batch_is_released_when_sending_next_batch(tmp_path):
    batch_refs = []

    def generate_batches():
        for i in range(4):
            batch = pa.record_batch(
                {
                    "message_id": [str(i)],
                    "batch_date": BATCH_DATES[:1],
                    "payload": ["x"],
                }
            )
            batch_refs.append(weakref.ref(batch))
            yield batch

    transport = transports.mqtt("localhost", pause=0).through(
        lambda: RecordingClient(tmp_path.as_uri())
    )
    live_batch_counts = [
        sum(ref() is not None for ref in batch_refs)
        for _ in _send_partition(transport, "out", generate_batches())
    ]
    assert live_batch_counts == [1, 1, 1, 1]
    assert pq.read_table(tmp_path)["message_id"].to_pylist() == [
        "0",
        "1",
        "2",
        "3",
        None,
    ]
