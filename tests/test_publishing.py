"""Tests for routing, send order, rate limiting and resuming, using a broker that records its calls."""

from __future__ import annotations

import json
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.errors import PythonException

from daytally.plans import messages as layouts
from daytally.plans.messages import ERROR, MESSAGE_COLUMNS, SUMMARY
from daytally.queries import recovery
from daytally.sinks import transports
from daytally.sinks.json_files import write_json_arrays
from daytally.sinks.outbox import Outbox
from daytally.sinks.recording import CallLog
from tests.support import assert_matches_sql, collect_multiset, day, make_df, to_money

SCHEMA = "batch_date date, " + ", ".join(map(" ".join, MESSAGE_COLUMNS.items()))
DAYS = [day(0), day(1), day(2)]


def make_sample_messages(spark, days=DAYS):
    """Build a DataFrame with twelve summaries and three identical errors per day."""
    total_price = to_money("123456789012345678.91")
    summaries = [
        (batch_date, SUMMARY, f'c"{n}\\é', None, n, total_price, None)
        for batch_date in days
        for n in range(12)
    ]
    errors = [
        (batch_date, ERROR, None, "o9", None, None, "Lost.") for batch_date in days
    ] * 3
    return make_df(spark, SCHEMA, errors + summaries)


@pytest.fixture
def outbox(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path / "outbox"))
    outbox.store(make_sample_messages(spark), DAYS, layouts.ALL_ORDERS_LAYOUT)
    return outbox


@pytest.fixture
def broker(spark, tmp_path):
    return CallLog(spark, str(tmp_path / "the broker"))


@pytest.mark.parametrize(
    "layout",
    [layouts.ALL_ORDERS_LAYOUT, layouts.MATCHED_LAYOUT, layouts.ITEM_DRIVEN_LAYOUT],
)
def test_messages_round_trip_through_layout_and_envelope(spark, layout):
    messages_df = make_sample_messages(spark)
    transport = transports.sqs("results")
    payloads_df = transport.route(
        messages_df.withColumn("record", layout.encode())
    ).select("batch_date", "payload")
    assert collect_multiset(
        layout.decode(transport.unwrap(payloads_df), "record"), *messages_df.columns
    ) == collect_multiset(messages_df)


@pytest.mark.parametrize(
    ("transport", "summaries_to", "errors_to", "declaration"),
    [
        (transports.sqs("results"), "results", "results", None),
        (transports.amqp("localhost"), "data_queue", "data_queue_error", "declare"),
        (
            transports.amqp("localhost", error_queue="data_queue"),
            "data_queue",
            "data_queue",
            "declare",
        ),
        (
            transports.amqp(
                "localhost", summary_queue="s", error_queue="e", durable=True
            ),
            "s",
            "e",
            "declare_durable",
        ),
        (
            transports.mqtt("localhost", pause=0),
            "customer_messages",
            "error_messages",
            None,
        ),
    ],
    ids=["sqs", "amqp", "amqp_single", "amqp_durable", "mqtt"],
)
def test_connections_declare_send_and_close_with_summaries_first(
    outbox, broker, transport, summaries_to, errors_to, declaration
):
    counts = outbox.publish(transport.through(broker.connect))

    assert counts == {
        (batch_date, message_type): count
        for batch_date in DAYS
        for message_type, count in ((SUMMARY, 12), (ERROR, 3))
    }
    calls = broker.calls().orderBy("connection", "call_no").collect()
    declare_steps = [
        (declaration, name)
        for name in dict.fromkeys([summaries_to, errors_to])
        if declaration
    ]
    for _, connection_calls in groupby(calls, lambda call: call.connection):
        steps = [
            step
            for step, _ in groupby(
                (call.action, call.destination) for call in connection_calls
            )
        ]
        assert steps in (
            [*declare_steps, ("send", name), ("close", None)]
            for name in (summaries_to, errors_to)
        )
    summaries, errors = (
        [call for call in calls if message_type in (call.payload or "")]
        for message_type in (SUMMARY, ERROR)
    )
    assert [call.destination for call in summaries + errors] == [summaries_to] * 36 + [
        errors_to
    ] * 9
    assert max(call.called_at for call in summaries) < min(
        call.called_at for call in errors
    )


def test_sqs_sends_envelopes_in_batches_of_at_most_ten(outbox, broker):
    outbox.publish(transports.sqs("results").through(broker.connect))
    sends_df = broker.calls().filter("action = 'send'")
    assert max(collect_multiset(sends_df, "connection", "call_no").values()) == 10
    for (payload,) in collect_multiset(sends_df, "payload"):
        envelope = json.loads(payload)
        record = json.loads(envelope["MessageBody"])
        assert list(envelope) == ["Id", "MessageBody"]
        assert (
            envelope["Id"]
            == record[
                "customer_reference" if record["type"] == SUMMARY else "order_reference"
            ]
        )


def test_mqtt_pauses_after_each_message(outbox, broker):
    outbox.publish(transports.mqtt("localhost").through(broker.connect), DAYS[:1])
    send_times = sorted(
        call.called_at for call in broker.calls().filter("action = 'send'").collect()
    )
    assert len(send_times) == 15
    assert min(later - earlier for earlier, later in pairwise(send_times)) >= timedelta(
        seconds=0.1
    )


@pytest.mark.parametrize(("max_connections", "senders"), [(None, 1), (3, 3)])
def test_mqtt_senders_share_rate_limit_of_ten_messages_per_second(
    outbox, broker, max_connections, senders
):
    assert outbox.read().rdd.getNumPartitions() == 3
    outbox.publish(
        transports.mqtt("localhost", max_connections=max_connections).through(
            broker.connect
        )
    )
    sends = broker.calls().filter("action = 'send'").orderBy("called_at").collect()
    assert len({send.connection for send in sends[:36]}) == senders
    # Allow for scheduling jitter: a late send shortens the interval to the tenth message after it.
    assert min(
        later.called_at - send.called_at for send, later in zip(sends, sends[10:])
    ) > timedelta(seconds=0.9)


def test_restart_publishes_only_days_not_marked_as_sent(
    spark, tmp_path, outbox, broker
):
    transport = transports.sqs("results")
    with pytest.raises(PythonException, match="broker went down"):
        outbox.publish(
            transport.through(broker.with_outage_on(DAYS[1])), days_per_step=1
        )
    restarted_outbox = Outbox(spark, str(tmp_path / "outbox"))
    assert restarted_outbox.unsent_days() == DAYS[1:]

    restarted_outbox.publish(transport.through(broker.connect))

    assert not restarted_outbox.publish(transport.through(broker.connect))
    delivery_counts = collect_multiset(broker.messages(), "batch_date", "times_sent")
    assert delivery_counts == {
        (DAYS[0], 1): 15,
        (DAYS[1], 2): 10,
        (DAYS[1], 1): 5,
        (DAYS[2], 1): 15,
    }


def test_overwriting_day_marks_it_unsent(spark, outbox, broker):
    outbox.publish(transports.sqs("results").through(broker.connect))
    outbox.store(
        make_sample_messages(spark, DAYS[:1]), DAYS[:1], layouts.COMPACT_LAYOUT
    )
    assert outbox.unsent_days() == DAYS[:1]


def test_resume_after_outage_delivers_all_errors_and_resends_only_failed_day(
    spark, awkward_dir
):
    received_df = recovery.publish_resume(spark, str(awkward_dir))
    assert_matches_sql(
        received_df.drop("times_sent"), recovery.PUBLISH_RESUME_ERRORS_SQL, awkward_dir
    )
    delivery_counts = collect_multiset(received_df, "batch_date", "times_sent")
    assert {
        batch_date for batch_date, times_sent in delivery_counts if times_sent > 1
    } == {max(batch_date for batch_date, _ in delivery_counts)}


@pytest.mark.usefixtures("as_if_large")
def test_json_arrays_are_partitioned_by_day_in_page_order(spark, tmp_path):
    pages = [
        (batch_date, page_no, f"[{page_no}]")
        for page_no in range(40, 0, -1)
        for batch_date in DAYS
    ]
    write_json_arrays(
        make_df(spark, "batch_date date, page_no int, json_text string", pages),
        str(tmp_path),
    )
    for batch_date in DAYS:
        part_files = sorted(tmp_path.glob(f"data/*/batch_date={batch_date}/part-*"))
        arrays = [
            json.loads(line)
            for part_file in part_files
            for line in part_file.read_text().splitlines()
        ]
        assert arrays == [[n] for n in range(1, 41)]
