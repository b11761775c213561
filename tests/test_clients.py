"""Tests for the calls broker clients make to their mocked libraries. The credentials are fake."""

from __future__ import annotations

import sys
from datetime import datetime, timezone
from unittest.mock import ANY, MagicMock, call

import pytest

from daytally.sinks import transports
from daytally.sinks.clients import (
    SQS_MAX_BYTES,
    BrokerError,
    Delivery,
    Credentials,
    Message,
    SqsClient,
)

CREDENTIALS = Credentials("test-user", "test-password")
MESSAGES = [
    Message("id-1", "2024-02-28", '{"a":"é"}'),
    Message("id-2", "2024-02-28", '{"a":"é"}'),
]


@pytest.fixture
def library(monkeypatch):
    mock = MagicMock()
    for name in ("boto3", "pika", "paho.mqtt.client"):
        monkeypatch.setitem(sys.modules, name, mock)
    mock.client.return_value.send_message_batch.return_value = {}
    mock.client.return_value.delete_message_batch.return_value = {}
    return mock


def get_sent_entries(library) -> list[list[dict]]:
    return [
        mock_call.kwargs["Entries"]
        for mock_call in library.client.return_value.send_message_batch.call_args_list
    ]


def test_sqs_sends_duplicate_payloads_with_distinct_entry_ids(library):
    transports.sqs("url", region="eu-west-1", login=CREDENTIALS).connect().send(
        "url", MESSAGES
    )
    library.client.assert_called_once_with(
        "sqs",
        region_name="eu-west-1",
        endpoint_url=None,
        aws_access_key_id="test-user",
        aws_secret_access_key="test-password",
    )
    [entries] = get_sent_entries(library)
    assert [(entry["Id"], entry["MessageBody"]) for entry in entries] == [
        ("0", '{"a":"é"}'),
        ("1", '{"a":"é"}'),
    ]
    assert entries[1]["MessageAttributes"]["message_id"] == {
        "DataType": "String",
        "StringValue": "id-2",
    }


def test_sqs_splits_oversized_batch(library):
    SqsClient().send(
        "url", [Message("id", "2024-02-28", "x" * (SQS_MAX_BYTES // 3))] * 3
    )
    assert list(map(len, get_sent_entries(library))) == [2, 1]


def test_sqs_retries_only_failed_entries_and_raises_after_max_attempts(library):
    library.client.return_value.send_message_batch.return_value = {
        "Failed": [{"Id": "1", "Code": "Throttled"}]
    }
    with pytest.raises(BrokerError, match="Throttled"):
        SqsClient().send("url", MESSAGES)
    assert [
        [entry["Id"] for entry in entries] for entries in get_sent_entries(library)
    ] == [["0", "1"], ["1"], ["1"]]


def test_sqs_receives_and_deletes(library):
    sqs = library.client.return_value
    message = {
        "MessageId": "m",
        "Body": "text",
        "ReceiptHandle": "r",
        "Attributes": {"SentTimestamp": "1500"},
    }
    message_with_outbox_id = {
        **message,
        "MessageAttributes": {
            "message_id": {"DataType": "String", "StringValue": "id-1"}
        },
    }
    sqs.receive_message.side_effect = [
        {"Messages": [message, message_with_outbox_id]},
        {},
    ]
    client = SqsClient()
    sent_at = datetime(1970, 1, 1, 0, 0, 1, 500_000, timezone.utc)
    deliveries = [
        Delivery("m", sent_at, "text", "r", outbox_id) for outbox_id in (None, "id-1")
    ]
    assert [client.receive("url", 10, 5, 300) for _ in range(2)] == [deliveries, []]
    sqs.receive_message.assert_called_with(
        QueueUrl="url",
        MaxNumberOfMessages=10,
        WaitTimeSeconds=5,
        VisibilityTimeout=300,
        AttributeNames=["SentTimestamp"],
        MessageAttributeNames=["message_id"],
    )
    client.delete("url", ["r"])
    sqs.delete_message_batch.assert_called_once_with(
        QueueUrl="url", Entries=[{"Id": "0", "ReceiptHandle": "r"}]
    )


def test_amqp_publishes_persistent_messages_to_default_exchange_and_commits_once_per_batch(
    library,
):
    client = transports.amqp("host", virtual_host="sales", login=CREDENTIALS).connect()
    client.declare("queue", True)
    client.send("queue", MESSAGES)
    client.close()

    library.PlainCredentials.assert_called_once_with("test-user", "test-password")
    library.ConnectionParameters.assert_called_once_with(
        host="host",
        port=5672,
        virtual_host="sales",
        credentials=library.PlainCredentials.return_value,
    )
    connection = library.BlockingConnection.return_value
    publish_call = call.basic_publish(
        "", "queue", '{"a":"é"}'.encode(), ANY, mandatory=True
    )
    assert connection.channel.return_value.method_calls == [
        call.tx_select(),
        call.add_on_return_callback(ANY),
        call.queue_declare(queue="queue", durable=True),
        publish_call,
        publish_call,
        call.tx_commit(),
    ]
    assert (
        connection.channel.return_value.basic_publish.call_args.args[3]
        is library.BasicProperties.return_value
    )
    assert (
        library.BasicProperties.call_args.kwargs["delivery_mode"]
        is library.DeliveryMode.Persistent
    )
    connection.close.assert_called_once_with()


def test_mqtt_waits_for_acknowledgements_and_disconnects(library):
    transport = transports.mqtt("host", login=CREDENTIALS)
    client = transport.connect()
    _ = transport.connect()
    mqtt = library.Client.return_value
    assert (
        len(
            {
                mock_call.kwargs["client_id"]
                for mock_call in library.Client.call_args_list
            }
        )
        == 2
    )
    mqtt.username_pw_set.assert_called_with("test-user", "test-password")
    mqtt.connect.assert_called_with("host", 1883)

    mqtt.publish.return_value.is_published.side_effect = [True, False]
    with pytest.raises(BrokerError, match="No acknowledgement"):
        client.send("topic", MESSAGES)
    mqtt.publish.assert_called_with("topic", '{"a":"é"}', qos=1)
    client.close()
    assert mqtt.method_calls[-2:] == [call.disconnect(), call.loop_stop()]


def test_missing_dependency_error_names_package_extra(monkeypatch):
    monkeypatch.setitem(sys.modules, "pika", None)
    with pytest.raises(ImportError, match=r"daytally\[amqp\]"):
        transports.amqp("host").connect()


def test_transport_repr_omits_password():
    assert "test-password" not in repr(transports.amqp("host", login=CREDENTIALS))
