"""Compare the CSV and JSON expressions with Python's standard library parsers on full tables.

The SQL statements split CSV text with the same kind of regex as the library, so these tests provide the
independent check.
"""

from __future__ import annotations

import csv
import io
import json
from collections import Counter

import pytest

from daytally.plans.decoding import decode
from daytally.sources.tables import read_table
from daytally.sources.uploads import parse_csv_cells, filter_csv_objects
from tests.support import collect_multiset


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_dir, awkward_dir) -> str:
    return str(data_dir / "sf0.01" if request.param == "sample" else awkward_dir)


def reference_parse_cells(content: bytes) -> list[tuple]:
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return []
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    return [
        (record_no, name, value)
        for record_no, record in enumerate(records, start=1)
        for name, value in dict(
            zip(header, record + [None] * len(header), strict=False)
        ).items()
    ]


def json_object(text: str) -> dict:
    try:
        value = json.loads(text)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def reference_parse_message(body: str) -> tuple:
    inner_body = json_object(body).get("MessageBody")
    record = json_object(inner_body if isinstance(inner_body, str) else body)

    def coalesce_fields(field_names: str, *allowed_types: type):
        value = next(
            (
                record[name]
                for name in field_names.split()
                if record.get(name) is not None
            ),
            None,
        )
        return value if type(value) in allowed_types else None

    customer_reference = coalesce_fields("customer_reference", str)
    order_count = coalesce_fields(
        "orders order_count number_of_orders order_reference", int
    )
    total_price = coalesce_fields("total_price total_amount_spent", int, float)
    if None not in (customer_reference, order_count, total_price):
        return (
            "customer_message",
            customer_reference,
            None,
            order_count,
            total_price,
            None,
        )
    for name in ("message", "error_message"):
        if (text := coalesce_fields(name, str)) is not None:
            return (
                "error_message",
                customer_reference,
                coalesce_fields("order_reference", str),
                None,
                None,
                text,
            )
    return "invalid", None, None, None, None, None


def test_parsed_uploads_match_stdlib_csv(spark, folder):
    uploads_df = filter_csv_objects(read_table(spark, folder, "bucket_uploads"))
    expected = Counter(
        (row.upload_id, *cell)
        for row in uploads_df.collect()
        for cell in reference_parse_cells(row.file_bytes)
    )
    assert collect_multiset(parse_csv_cells(uploads_df)) == expected


def test_decoded_messages_match_stdlib_json(spark, folder):
    decoded_df = decode(read_table(spark, folder, "queue_messages"))
    columns = (
        "type",
        "customer_reference",
        "order_reference",
        "order_count",
        "total_price",
        "message",
    )
    actual = {
        body: tuple(message)
        for body, *message in collect_multiset(decoded_df, "body", *columns)
    }
    assert actual == {body: reference_parse_message(body) for body in actual}
    assert {message[0] for message in actual.values()} == {
        "customer_message",
        "error_message",
        "invalid",
    }
