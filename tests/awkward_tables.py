"""Small test tables made up mostly of edge cases. All values, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import json
from pathlib import Path
from random import Random

from daytally.feed import ENTITIES, FIELDS
from daytally.functions.dates import file_name
from tests.support import append_part_file, day, make_timestamp

TEXTS = [None, "", " ", "NA", "null", 'say "hi"', "a,b", "back\\slash\\"]
TEXTS += ["two\nlines", "cr\r\nlf", "\r", "#1", "\té", "e\u0301"]
CUSTOMERS = [
    None,
    "",
    " ",
    "undefined",
    "C1",
    "c1 ",
    "é",
    "e\u0301",
    "\uffff",
    "😀",
    *(f"c{n}" for n in range(14)),
]
ORDERS = [None, "", " ", "O1", "007", "7", *(f"o{n}" for n in range(60))]
VALID_PRICES = [
    "12.5",
    " 7 ",
    "+3.10",
    "1E2",
    ".5",
    "3.",
    "-0.004",
    "-2.345",
    "-0.00",
    "\t9\n",
    "0",
    "1200",
    "0.01",
]
INVALID_PRICES = [
    None,
    "",
    " ",
    "12 net",
    "8,40",
    "$5",
    "NaN",
    "9e99",
    "-7kg",
    "1d",
    "6e",
    "1e15",
    "-1e15",
    "٣",
]
VALUES_BY_COLUMN = {
    "id": [None, "", "1", "2", " 3 ", "x", "2.0", "+4", "9223372036854775808"],
    "first_name": ["Ada", "Ada", "Ada", None, ""],
    "last_name": TEXTS,
    "customer_reference": CUSTOMERS + ["walk-in"] * 12,
    "status": [None, "", "Active", " active ", "ACTIVE\u00a0", "İnactive"],
    "order_status": [None, "", "Delivered", "DELIVERED ", "Cancelled"],
    "order_reference": ORDERS + ["till"] * 25,
    "order_timestamp": [None, "", "1708356526", "2024-02-19", "0", "-5"],
    "item_name": TEXTS + ["bowl", "jar", "rack", "😀"] * 15,
    "quantity": [
        None,
        "",
        "1",
        "1",
        "1",
        "2",
        "3",
        "0",
        "000",
        "-2",
        "2.0",
        "2 pcs",
        "999999999",
        "2147483648",
    ],
    "total_price": VALID_PRICES,
}
RECORDS = [
    {
        "type": "customer_message",
        "customer_reference": "c1",
        "orders": 2,
        "total_price": 174.39999999999998,
    },
    {
        "customer_reference": "c1",
        "order_reference": 3,
        "total_price": 7,
        "type": "error_message",
    },
    {
        "customer_reference": "",
        "number_of_orders": -1,
        "total_amount_spent": 1e21,
        "orders": None,
        "total_price": None,
    },
    {
        "customer_reference": "c2",
        "order_count": 1,
        "total_price": 0.5,
        "message": "both kinds",
        "extra": {"orders": 9},
    },
    {"customer_reference": "c2", "orders": "2", "order_count": 2, "total_price": 1},
    {"customer_reference": "c2", "orders": 2.0, "total_price": 1},
    {"customer_reference": "c2", "orders": True, "total_price": 1},
    {"customer_reference": "c2", "orders": 2, "total_price": "1.5"},
    {"customer_reference": 5, "orders": 2, "total_price": 1},
    {"Customer_Reference": "c2", "orders": 2, "total_price": 1},
    {"customer_reference": None, "order_reference": "o1", "message": "Lost order."},
    {
        "customer_reference": "c3",
        "order_reference": 4,
        "message": 5,
        "error_message": "Lost 😀",
    },
    {"customer_reference": "", "message": ""},
    {"Id": "x", "MessageBody": {"message": "not text"}},
    {"Id": 7, "MessageBody": json.dumps({"message": "number for an id"})},
    [{"message": "in an array"}],
    {},
    None,
    "just text",
]
MALFORMED_JSON = ["", "ping", '{"message": "cut', '{"message": "x"} more']
MALFORMED_JSON += ['{"message": "x"},{}', "{'message': 'x'}", '{"message": "x"}]']
MALFORMED_JSON += ['{"message":"x"},{"daytally_end_of_text":true}]junk']
MALFORMED_FILES = [
    b"",
    b"\n\r\n",
    b"\xef\xbb\xbf",
    b"id;total_price\n1;2\n",
    "id,é\n1,2\n".encode("latin-1"),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = Random(seed)
    tables = {
        "daily_customers": _generate_feed_rows(
            rng, "customers", 150, [0, 1, 2, 3, 9, 12, 41]
        ),
        "daily_orders": _generate_feed_rows(
            rng, "orders", 220, [0, 0, 0, 1, 2, 3, 9, 10, 41]
        ),
        "daily_items": _generate_feed_rows(
            rng, "items", 900, [-2, 0, 0, 0, 1, 2, 9, 10, 13, 41]
        ),
        "arrival_notices": _generate_notifications(rng),
        "bucket_uploads": _uploads(rng) + _generate_schema_drift_uploads(),
        "queue_messages": _generate_deliveries(rng),
    }
    logged_messages = Random(seed).choices(tables["queue_messages"], k=300)
    tables["sent_messages"] = [
        (n, *message[1:])
        for n, message in enumerate(
            [*logged_messages, ("", make_timestamp(99), "never stored")]
        )
    ]
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        append_part_file(output_dir, table_name, rows[::2])
        append_part_file(output_dir, table_name, rows[1::2])


def _record(
    rng: Random, entity: str, invalid_prices: list[str | None]
) -> list[str | None]:
    values = {**VALUES_BY_COLUMN, "total_price": VALID_PRICES + invalid_prices}
    return [rng.choice(values[column]) for column in FIELDS[entity]]


def _generate_feed_rows(
    rng: Random, entity: str, num_rows: int, day_offsets: list[int]
) -> list[tuple]:
    """Generate feed rows with sparse, possibly negative IDs. Day 1 has blank prices and day 2 malformed ones."""
    rows = []
    for row_id in rng.sample(range(-(10**12), 10**15), num_rows):
        offset = rng.choice(day_offsets)
        fields = _record(
            rng, entity, {1: INVALID_PRICES[:2], 2: INVALID_PRICES}.get(offset, [])
        )
        clean_rows = [row for row in rows if row[1] == day(0)]
        if clean_rows and rng.random() < 0.1:
            fields = rng.choice(clean_rows)[2:]
        rows.append((row_id, day(offset), *fields))
    if entity == "items":
        rows += [
            (10**15 + n, day(9), "9", "till", "safe", "1", "999999999999999.9")
            for n in range(120)
        ]
    return rows


def _generate_notifications(rng: Random) -> list[tuple]:
    keys = [
        file_name(entity, day(offset))
        for entity in ENTITIES
        for offset in (-2, 0, 0, 2, 3, 9, 12, 50)
    ]
    keys += [
        file_name("orders", day(10)),
        file_name("items", day(10)),
        "old/" + file_name("customers", day(10)),
    ]
    keys += [
        file_name("customers", day(10)) + "\n",
        file_name("Customers", day(10)),
        "items_31022024.csv",
        "",
    ]
    notifications = [
        (index, make_timestamp(rng.random()), key) for index, key in enumerate(keys)
    ]
    return notifications + rng.sample(notifications, 5)


def _uploads(rng: Random) -> list[tuple]:
    objects = [
        ("shop", key, "items")
        for key in ("notes.csv", "notes.csv", "items_30022024.csv", "backup.zip")
    ]
    for bucket in ["shop", "Shop", "shop ", *(f"shop-{n}" for n in range(9))]:
        for offset in (0, 1):
            for entity in ENTITIES:
                objects += [
                    (bucket, file_name(entity, day(offset)), entity)
                ] * rng.choice([0, *[1] * 8, 2, 2, 3])
    objects += [("shop", file_name("items", day(0)), "items")] * 40
    upload_ids = rng.sample(range(1_000), len(objects))
    return [
        (
            upload_id,
            bucket,
            key,
            make_timestamp(rng.choice([-1, 5, 23.9, 24, 70])),
            _generate_csv_file(rng, entity),
        )
        for upload_id, (bucket, key, entity) in zip(upload_ids, objects, strict=True)
    ]


def _generate_schema_drift_uploads() -> list[tuple]:
    headers = [
        (0, "a,b"),
        (1, "b,a,a"),
        (2, "gone"),
        (2, ""),
        (3, "a,B,,😀"),
        (9, "overwritten"),
        (9, "a"),
    ]
    return [
        (
            1_000 + index,
            "updated shop",
            file_name("orders", day(offset)),
            make_timestamp(0),
            header.encode(),
        )
        for index, (offset, header) in enumerate(headers)
    ]


def _generate_csv_file(rng: Random, entity: str) -> bytes:
    if rng.random() < 0.08:
        return rng.choice(MALFORMED_FILES)
    invalid_prices = INVALID_PRICES if rng.random() < 0.15 else []
    records = [list(FIELDS[entity])]
    records += [
        _record(rng, entity, invalid_prices) for _ in range(rng.choice([0, 9, 20, 20]))
    ]
    records += [_record(Random(0), entity, [])] * rng.randrange(3)
    column_order = rng.sample(range(5), 5)
    duplicate_columns = [rng.choice(FIELDS[entity])] if rng.random() < 0.2 else []

    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    for row_index, record in enumerate(records):
        buffer.write(line_ending * (rng.random() < 0.1))
        fields = duplicate_columns + [
            record[column_index] for column_index in column_order
        ]
        writer.writerow(
            rng.choice([fields] * 12 + [fields[:3], [*fields, "surplus"]])
            if row_index
            else fields
        )
    content = buffer.getvalue().removesuffix(rng.choice(["", line_ending]))
    return content.encode(rng.choice(["utf-8", "utf-8-sig"]))


def _generate_deliveries(rng: Random) -> list[tuple]:
    bodies = [json.dumps(record) for record in RECORDS] + MALFORMED_JSON
    bodies += [json.dumps({"Id": "e", "MessageBody": body}) for body in bodies]
    timestamps = [make_timestamp(hours) for hours in (0, 0.5, 1, 23.99, 24)]
    messages = [
        (f"m{index}", rng.choice(timestamps), body)
        for index, body in enumerate(bodies * 3)
    ]
    return messages + rng.choices(messages, k=40) + [messages[0]] * 80
