"""Message broker clients with a common interface.

Each client is opened by a Spark task and lives for the duration of that task. The broker libraries (boto3, pika
and paho-mqtt) are optional dependencies, imported lazily on the executors that connect.
"""

from __future__ import annotations

import importlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from types import ModuleType
from typing import NamedTuple, Protocol

# SQS limits per batch request.
SQS_MAX_ENTRIES = 10
SQS_MAX_BYTES = 256 * 1024

_SQS_MAX_ATTEMPTS = 3
_SQS_ATTRIBUTE_BYTES = 64
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class BrokerError(Exception):
    """Raised when a broker rejects or fails to acknowledge a request."""


@dataclass(frozen=True)
class Credentials:
    """A username and password, or an access key ID and secret access key for SQS."""

    username: str
    password: str = field(default="", repr=False)


class Message(NamedTuple):
    """An outgoing message. The ID and batch date are sent as metadata if the protocol supports it."""

    message_id: str
    batch_date: str
    payload: str


class Delivery(NamedTuple):
    """A message received from a queue. The receipt handle is required to delete it.

    `message_id` is assigned by the broker. A retried send gets a new `message_id` but keeps its `outbox_id`.
    """

    message_id: str
    sent_at: datetime
    body: str
    receipt: str
    outbox_id: str | None = None


class Sender(Protocol):
    def declare(self, destination: str, durable: bool) -> None:
        """Ensure that the destination exists, if the protocol requires it."""

    def send(self, destination: str, messages: Sequence[Message]) -> None:
        """Send the messages and block until the broker has accepted all of them."""

    def close(self) -> None: ...


class Receiver(Protocol):
    def receive(
        self, queue: str, max_messages: int, wait_seconds: int, visibility_timeout: int
    ) -> list[Delivery]:
        """Receive messages. Unless deleted, they are redelivered after `visibility_timeout` seconds."""

    def delete(self, queue: str, receipts: Sequence[str]) -> None: ...

    def close(self) -> None: ...


class SqsClient:
    """A `Sender` and `Receiver` for SQS. Uses boto3's default credential chain if `login` is omitted."""

    def __init__(
        self,
        region: str | None = None,
        endpoint_url: str | None = None,
        login: Credentials | None = None,
    ) -> None:
        auth_kwargs = (
            {
                "aws_access_key_id": login.username,
                "aws_secret_access_key": login.password,
            }
            if login
            else {}
        )
        self._sqs = _import_optional_dependency("boto3", "sqs").client(
            "sqs", region_name=region, endpoint_url=endpoint_url, **auth_kwargs
        )

    def declare(self, destination: str, durable: bool) -> None:
        """No-op: SQS queues are provisioned with the infrastructure, not by producers."""

    def send(self, destination: str, messages: Sequence[Message]) -> None:
        for batch in _batch_by_size(messages):
            entries = [
                {
                    "MessageBody": message.payload,
                    "MessageAttributes": {
                        name: {"DataType": "String", "StringValue": value}
                        for name, value in _labels(message).items()
                    },
                }
                for message in batch
            ]
            _call_batch_with_retries(self._sqs.send_message_batch, destination, entries)

    def receive(
        self, queue: str, max_messages: int, wait_seconds: int, visibility_timeout: int
    ) -> list[Delivery]:
        response = self._sqs.receive_message(
            QueueUrl=queue,
            MaxNumberOfMessages=max_messages,
            WaitTimeSeconds=wait_seconds,
            VisibilityTimeout=visibility_timeout,
            AttributeNames=["SentTimestamp"],
            MessageAttributeNames=["message_id"],
        )
        return [
            Delivery(
                message_id=message["MessageId"],
                sent_at=_EPOCH
                + timedelta(milliseconds=int(message["Attributes"]["SentTimestamp"])),
                body=message["Body"],
                receipt=message["ReceiptHandle"],
                outbox_id=message.get("MessageAttributes", {})
                .get("message_id", {})
                .get("StringValue"),
            )
            for message in response.get("Messages", [])
        ]

    def delete(self, queue: str, receipts: Sequence[str]) -> None:
        entries = [{"ReceiptHandle": receipt} for receipt in receipts]
        _call_batch_with_retries(self._sqs.delete_message_batch, queue, entries)

    def close(self) -> None:
        self._sqs.close()


class AmqpClient:
    """A `Sender` for AMQP 0-9-1 that publishes to the default exchange.

    Each send is one transaction. Publisher confirms on a blocking channel would cost a round trip per message.
    """

    def __init__(
        self, host: str, port: int, virtual_host: str, login: Credentials | None = None
    ) -> None:
        self._pika = _import_optional_dependency("pika", "amqp")
        auth_kwargs = (
            {"credentials": self._pika.PlainCredentials(login.username, login.password)}
            if login
            else {}
        )
        params = self._pika.ConnectionParameters(
            host=host, port=port, virtual_host=virtual_host, **auth_kwargs
        )
        self._connection = self._pika.BlockingConnection(params)
        self._channel = self._connection.channel()
        self._channel.tx_select()
        self._channel.add_on_return_callback(_raise_on_returned_message)
        self._durable: dict[str, bool] = {}

    def declare(self, destination: str, durable: bool) -> None:
        self._channel.queue_declare(queue=destination, durable=durable)
        self._durable[destination] = durable

    def send(self, destination: str, messages: Sequence[Message]) -> None:
        modes = self._pika.DeliveryMode
        mode = modes.Persistent if self._durable.get(destination) else modes.Transient
        for message in messages:
            properties = self._pika.BasicProperties(
                content_type="application/json",
                delivery_mode=mode,
                headers=_labels(message),
            )
            self._channel.basic_publish(
                "", destination, message.payload.encode(), properties, mandatory=True
            )
        self._channel.tx_commit()
        self._connection.process_data_events(0)

    def close(self) -> None:
        if self._connection.is_open:
            self._connection.close()


class MqttClient:
    """A `Sender` for MQTT that publishes at QoS 1."""

    def __init__(
        self,
        host: str,
        port: int,
        login: Credentials | None = None,
        timeout_seconds: float = 60.0,
    ) -> None:
        paho = _import_optional_dependency("paho.mqtt.client", "mqtt")
        # Each task needs a unique client ID: the broker disconnects a client when another connects with the same ID.
        self._mqtt = paho.Client(
            paho.CallbackAPIVersion.VERSION2,
            client_id=f"daytally{uuid.uuid4().hex[:15]}",
        )
        self._timeout_seconds = timeout_seconds
        if login:
            self._mqtt.username_pw_set(login.username, login.password)
        self._mqtt.connect(host, port)
        self._mqtt.loop_start()

    def declare(self, destination: str, durable: bool) -> None:
        """No-op: MQTT topics are created implicitly on first use."""

    def send(self, destination: str, messages: Sequence[Message]) -> None:
        in_flight = [
            self._mqtt.publish(destination, message.payload, qos=1)
            for message in messages
        ]
        for message_info in in_flight:
            message_info.wait_for_publish(self._timeout_seconds)
            if not message_info.is_published():
                raise BrokerError(
                    f"No acknowledgement for {destination} within {self._timeout_seconds} s."
                )

    def close(self) -> None:
        self._mqtt.disconnect()
        self._mqtt.loop_stop()


def _import_optional_dependency(module: str, extra: str) -> ModuleType:
    try:
        return importlib.import_module(module)
    except ImportError as error:
        raise ImportError(
            f"{module} is missing on this executor; install daytally[{extra}]."
        ) from error


def _raise_on_returned_message(channel, method, properties, body) -> None:
    raise BrokerError(f"The broker has no queue {method.routing_key}.")


def _labels(message: Message) -> dict[str, str]:
    return {"message_id": message.message_id, "batch_date": message.batch_date}


def _batch_by_size(messages: Sequence[Message]) -> Iterator[list[Message]]:
    batch, batch_bytes = [], 0
    for message in messages:
        message_bytes = (
            len(message.payload.encode())
            + len(message.message_id.encode())
            + _SQS_ATTRIBUTE_BYTES
        )
        if batch and batch_bytes + message_bytes > SQS_MAX_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(message)
        batch_bytes += message_bytes
    if batch:
        yield batch


def _call_batch_with_retries(
    operation: Callable[..., dict], queue: str, entries: list[dict]
) -> None:
    """Call an SQS batch operation, retrying failed entries. IDs are positional, as a batch may contain duplicates."""
    pending = [{"Id": str(index), **entry} for index, entry in enumerate(entries)]
    for _ in range(_SQS_MAX_ATTEMPTS):
        failures = {
            failure["Id"]: failure
            for failure in operation(QueueUrl=queue, Entries=pending).get("Failed", [])
        }
        pending = [entry for entry in pending if entry["Id"] in failures]
        if not pending:
            return
    raise BrokerError(
        f"{queue} refused {len(pending)} entries: {list(failures.values())}"
    )
