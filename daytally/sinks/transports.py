"""Message routing and delivery settings for SQS, AMQP and MQTT."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.json_text import wrap_in_envelope
from daytally.plans.messages import SUMMARY
from daytally.sinks.clients import (
    SQS_MAX_ENTRIES,
    AmqpClient,
    Credentials,
    MqttClient,
    Sender,
    SqsClient,
)

# Default destinations for summaries and errors, and the default MQTT send interval in seconds.
AMQP_SUMMARY_QUEUE = "data_queue"
AMQP_ERROR_QUEUE = "data_queue_error"
MQTT_SUMMARY_TOPIC = "customer_messages"
MQTT_ERROR_TOPIC = "error_messages"
MQTT_PAUSE_SECONDS = 0.1


@dataclass(frozen=True)
class Transport:
    """Routing and delivery settings for a broker. Create one with `sqs`, `amqp` or `mqtt`.

    Attributes:
        connect: connection factory, called once per sending task.
        enveloped: whether to wrap each record as `{"Id": ..., "MessageBody": ...}`.
        declared: whether to declare both destinations before sending, using the `durable` setting.
        messages_per_call: maximum number of messages per send call.
        pause: interval between send calls in seconds, across all connections.
        max_connections: maximum number of concurrent sending tasks; defaults to one per partition.
        dry_run: if true, the outbox does not mark published days as sent.
    """

    name: str
    connect: Callable[[], Sender]
    summary_destination: str
    error_destination: str
    enveloped: bool = False
    declared: bool = False
    durable: bool = False
    messages_per_call: int = 100
    pause: float = 0.0
    max_connections: int | None = None
    dry_run: bool = False

    def through(
        self, connect: Callable[[], Sender], *, dry_run: bool = False
    ) -> Transport:
        """Return a copy of this transport with a different connection factory, such as `CallLog.connect`."""
        return replace(self, connect=connect, dry_run=dry_run)

    def route(self, messages: DataFrame) -> DataFrame:
        """Add `destination` and `payload` columns. Expects each message's serialized JSON in `record`."""
        is_summary = F.col("type") == SUMMARY
        envelope_id = F.when(is_summary, F.col("customer_reference")).otherwise(
            F.col("order_reference")
        )
        return messages.withColumns(
            {
                "destination": F.when(is_summary, self.summary_destination).otherwise(
                    self.error_destination
                ),
                "payload": (
                    wrap_in_envelope(envelope_id, F.col("record"))
                    if self.enveloped
                    else F.col("record")
                ),
            }
        )

    def unwrap(self, received_df: DataFrame) -> DataFrame:
        """Extract `record` from payloads built by `route`, along with `envelope_id` if they have an envelope."""
        if not self.enveloped:
            return received_df.withColumn("record", F.col("payload"))
        return received_df.select(
            "*",
            F.json_tuple("payload", "Id", "MessageBody").alias("envelope_id", "record"),
        )


def sqs(
    queue_url: str,
    *,
    region: str | None = None,
    endpoint_url: str | None = None,
    login: Credentials | None = None,
    max_connections: int | None = None,
) -> Transport:
    """Create a single-queue SQS transport. Each message's envelope Id is its customer or order reference."""
    return Transport(
        name="sqs",
        connect=partial(SqsClient, region, endpoint_url, login),
        summary_destination=queue_url,
        error_destination=queue_url,
        enveloped=True,
        messages_per_call=SQS_MAX_ENTRIES,
        max_connections=max_connections,
    )


def amqp(
    host: str,
    *,
    port: int = 5672,
    virtual_host: str = "/",
    login: Credentials | None = None,
    summary_queue: str = AMQP_SUMMARY_QUEUE,
    error_queue: str = AMQP_ERROR_QUEUE,
    durable: bool = False,
    max_connections: int | None = None,
) -> Transport:
    """Create an AMQP transport that sends plain JSON to one queue per message type. Both may be the same queue."""
    return Transport(
        name="amqp",
        connect=partial(AmqpClient, host, port, virtual_host, login),
        summary_destination=summary_queue,
        error_destination=error_queue,
        declared=True,
        durable=durable,
        max_connections=max_connections,
    )


def mqtt(
    host: str,
    *,
    port: int = 1883,
    login: Credentials | None = None,
    summary_topic: str = MQTT_SUMMARY_TOPIC,
    error_topic: str = MQTT_ERROR_TOPIC,
    pause: float = MQTT_PAUSE_SECONDS,
    max_connections: int | None = None,
) -> Transport:
    """Create an MQTT transport that sends plain JSON to one topic per message type.

    Sends are rate limited to one message every `pause` seconds across all connections (ten per second by default).
    A nonzero `pause` uses a single connection unless `max_connections` is set higher.
    """
    return Transport(
        name="mqtt",
        connect=partial(MqttClient, host, port, login),
        summary_destination=summary_topic,
        error_destination=error_topic,
        messages_per_call=1 if pause else Transport.messages_per_call,
        pause=pause,
        max_connections=max_connections or (1 if pause else None),
    )
