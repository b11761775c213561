"""Which command takes which options."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from daytally.cli import commands
from daytally.plans.profiles import ALL_ORDERS, PROFILES
from daytally.queries import catalogue
from daytally.sinks.transports import MQTT_PAUSE_SECONDS

_OPTIONS = {
    "--source": {
        "required": True,
        "help": "folder or bucket with <entity>_<ddMMyyyy>.csv files",
    },
    "--tables": {"required": True, "help": "folder with <table>.parquet"},
    "--output": {
        "required": True,
        "help": "folder for the results and the job's state",
    },
    "--date": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "days as YYYY-MM-DD; default: today",
    },
    "--first": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "default: the earliest day",
    },
    "--last": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "default: the latest day",
    },
    "--profile": {
        "choices": PROFILES,
        "default": ALL_ORDERS.name,
        "help": "which orders count",
    },
    "--no-json": {"action": "store_true", "help": "do not write the two JSON outputs"},
    "--compact": {
        "action": "store_true",
        "help": "use the compact layouts for messages and JSON Lines",
    },
    "--ordered": {"action": "store_true", "help": "number each day's messages as seq"},
    "--page-size": {
        "type": int,
        "help": "write ordered JSON arrays of this many entries instead of JSON Lines",
    },
    "--fold": {
        "action": "store_true",
        "help": "afterwards store one row per key, for tools that read the files",
    },
    "--every": {
        "help": "keep running at an interval such as '1 minute'; default: stop when caught up"
    },
    "--queue-url": {"required": True, "help": "the SQS queue"},
    "--pollers": {"type": int, "default": 8, "help": "how many tasks poll at once"},
    "--username": {
        "help": f"user or access key; the secret is read from {commands.PASSWORD_ENV_VAR}"
    },
    "--region": {"help": "SQS region"},
    "--endpoint-url": {"help": "SQS endpoint, if not the region's own"},
    "--transport": {"choices": commands.TRANSPORTS, "default": "sqs"},
    "--broker": {"help": "SQS queue URL, or AMQP or MQTT host"},
    "--port": {"type": int, "help": "AMQP or MQTT port"},
    "--virtual-host": {"help": "AMQP virtual host"},
    "--summary-queue": {"help": "AMQP queue for summaries"},
    "--error-queue": {"help": "AMQP queue for errors"},
    "--durable": {"action": "store_true", "help": "declare the AMQP queues as durable"},
    "--summary-topic": {"help": "MQTT topic for summaries"},
    "--error-topic": {"help": "MQTT topic for errors"},
    "--pause": {
        "type": float,
        "help": f"seconds between MQTT messages of all senders; default {MQTT_PAUSE_SECONDS}",
    },
    "--max-connections": {"type": int, "help": "how many tasks may send at once"},
    "--record-to": {
        "metavar": "FOLDER",
        "help": "dry run: record the sends there and contact no broker",
    },
}
_LOGIN_OPTIONS = ("--username", "--region", "--endpoint-url")
_AMQP_OPTIONS = ("--virtual-host", "--summary-queue", "--error-queue", "--durable")
_MQTT_OPTIONS = ("--summary-topic", "--error-topic", "--pause")
_BROKER_OPTIONS = (
    "--transport",
    "--broker",
    "--port",
    *_AMQP_OPTIONS,
    *_MQTT_OPTIONS,
    "--max-connections",
    "--record-to",
    *_LOGIN_OPTIONS,
)
_QUEUE_OPTIONS = ("--queue-url", "--pollers", *_LOGIN_OPTIONS)
_DAILY_JOB_OPTIONS = ("--source", "--output", "--profile")
_OUTPUT_FORMAT_OPTIONS = ("--no-json", "--compact", "--ordered", "--page-size")
_BUCKETS_ARG_SPEC = {
    "nargs": "+",
    "help": "addresses or patterns such as '/data/shop-*'",
}


def parse(arguments: Sequence[str] | None = None) -> Namespace:
    """The options, with the function to call in `command`."""
    parser = ArgumentParser(
        prog="daytally", description="Reconcile daily customers, orders and items."
    )
    parser.add_argument(
        "--master", help="Spark master; default: that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[..., int], *flags: str) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    add(
        commands.run,
        *_DAILY_JOB_OPTIONS,
        "--date",
        *_OUTPUT_FORMAT_OPTIONS,
        *_BROKER_OPTIONS,
    )
    add(
        commands.watch,
        *_DAILY_JOB_OPTIONS,
        "--every",
        *_OUTPUT_FORMAT_OPTIONS,
        *_BROKER_OPTIONS,
    )
    add(commands.publish, "--output", *_BROKER_OPTIONS)
    add(commands.backfill, *_DAILY_JOB_OPTIONS, "--first", "--last")
    add(commands.buckets, "--output", "--profile").add_argument(
        "bucket", **_BUCKETS_ARG_SPEC
    )
    add(
        commands.watch_buckets, "--output", "--profile", "--every", *_BROKER_OPTIONS
    ).add_argument("bucket", **_BUCKETS_ARG_SPEC)
    add(commands.ingest_buckets, "--output").add_argument("bucket", **_BUCKETS_ARG_SPEC)
    add(commands.consume, "--output", "--every", *_QUEUE_OPTIONS)
    add(commands.round_trip, *_DAILY_JOB_OPTIONS, "--date", *_QUEUE_OPTIONS)
    add(commands.ingest, "--source", "--tables", "--first", "--last")
    add(commands.merge, "--tables", "--output", "--date", "--fold")
    add(commands.audit, "--tables", "--output")
    stream = add(commands.stream, "--tables", "--output", "--every")
    stream.add_argument("job", choices=commands.STREAMS)
    query = add(commands.query, "--tables")
    query.add_argument(
        "name", choices=catalogue(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: show the first rows",
    )
    files = add(commands.files)
    files.add_argument("table", help="an output such as <output>/summaries")
    files.add_argument(
        "--expired",
        action="store_true",
        help="list what the output no longer needs instead",
    )

    options = parser.parse_args(arguments)
    if options.command is commands.publish and not options.broker:
        parser.error("publish needs --broker")
    return options
