"""Test queries on a small dataset against hand-computed expected schemas and rows.

All customers, shops and messages are synthetic test data, including the JSON injection payload.
"""

from __future__ import annotations

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from daytally.feed import ENTITIES
from daytally.queries import catalogue
from tests.support import append_part_file, day, make_timestamp

A, B = day(0), day(1)
DAY_A_NOON_EPOCH = "1709121600"
UNLISTED = "Customer reference not found in customers."
ORPHAN = "Order reference not found in orders."
NEGATIVE = "Total price should not be negative."
UNDEFINED = "Customer reference is undefined."

SUMMARY_BODY = '{"customer_reference":"c1","orders":2,"total_price":7.5}'
COMPACT_BODY = '{"customer_reference":"c1","number_of_orders":3,"total_amount_spent":9}'
ENVELOPE_BODY = json.dumps({"Id": "c1", "MessageBody": COMPACT_BODY})
ERROR_BODY = '{"customer_reference":null,"order_reference":"o3","message":"Lost."}'
INJECTION_BODY = '{"message":"x"},{"daytally_end_of_text":true}]junk'
SENT_MESSAGES = [
    (make_timestamp(1), SUMMARY_BODY),
    (make_timestamp(2), ENVELOPE_BODY),
    (make_timestamp(2.5), ERROR_BODY),
    (make_timestamp(2.5), ERROR_BODY),
]

# On day A, c1 is duplicated, c2 has no orders, c9 is not yet in customers, and an o3 item arrives before its order.
# On day B, o1 is reassigned to c9 and one of its line items is resent.
INPUT_TABLES = {
    "daily_customers": [
        (1, A, "1", "Ada", "Old", "c1", "Active"),
        (2, A, "2", "Ada", "New", "c1", " ACTIVE"),
        (3, A, "3", "Bo", None, "c2", "Inactive"),
        (4, B, "2", "Ada", "New", "c1", "Suspended"),
        (5, B, "9", "Cy", "Late", "c9", "Active"),
    ],
    "daily_orders": [
        (11, A, "a", "c1", "Shipped", "o1", DAY_A_NOON_EPOCH),
        (12, A, "b", "c9", "Pending", "o2", "0"),
        (13, B, "c", "c9", "Returned", "o1", DAY_A_NOON_EPOCH),
        (14, B, "d", "c1", "Shipped", "o3", "2024-03-01"),
    ],
    "daily_items": [
        (21, A, "p", "o1", "jar", "2", "10.00"),
        (22, A, "q", "o1", "lid", "1", "-2.345"),
        (23, A, "r", "o2", "jar", "1", "500"),
        (24, A, "s", "o3", "lid", "2 pcs", "12 net"),
        (25, B, "p", "o1", "jar", "2", "10.00"),
    ],
    "bucket_uploads": [
        (
            1,
            "shop",
            "customers_28022024.csv",
            make_timestamp(1),
            b"customer_reference\nc1\n",
        ),
        (
            2,
            "shop",
            "orders_28022024.csv",
            make_timestamp(2),
            b"order_reference,customer_reference,note\no1,c1,gift\no2,c9\n",
        ),
        (
            3,
            "shop",
            "items_28022024.csv",
            make_timestamp(25),
            b"order_reference,total_price\no1,5\no1,1\n",
        ),
        (
            4,
            "shop",
            "items_28022024.csv",
            make_timestamp(26),
            b"total_price,order_reference\r\n5,o1\r\n2.5,o1\r\n",
        ),
        (
            5,
            "shop",
            "items_29022024.csv",
            make_timestamp(27),
            b"order_reference,note\n",
        ),
    ],
    "queue_messages": [
        *((f"m{n}", *message) for n, message in zip((1, 2, 3, 3), SENT_MESSAGES)),
        ("m4", make_timestamp(3), INJECTION_BODY),
    ],
    "arrival_notices": [
        (n, make_timestamp(n), f"{entity}_28022024.csv")
        for n, entity in enumerate(ENTITIES)
    ],
    "sent_messages": [(n, *message) for n, message in enumerate(SENT_MESSAGES)],
}

DATE = "batch_date date"
CUSTOMER = "customer_reference string"
ORDER = "order_reference string"
MONEY, PRICE = "decimal(28,2)", "decimal(18,2)"
SPEND_FIELDS = f"order_count bigint, total_price {MONEY}"
BATCH_FIELDS = f"bucket_name string, {DATE}"
CUSTOMER_FIELDS = "first_name string, last_name string, status string"
ORDER_FIELDS = f"{CUSTOMER}, order_status string, {ORDER}, order_timestamp string"
ITEM_FIELDS = "item_name string, quantity string, total_price string"
ORDER_SCHEMA = f"row_id bigint, {DATE}, id string, {ORDER_FIELDS}"
ITEM_SCHEMA = f"row_id bigint, {DATE}, id string, {ORDER}, {ITEM_FIELDS}"
ERROR_SCHEMA = f"{DATE}, type string, {CUSTOMER}, {ORDER}, message string"
MESSAGE_SCHEMA = (
    f"{DATE}, type string, {CUSTOMER}, {ORDER}, {SPEND_FIELDS}, message string"
)

DAY_A_MESSAGES = [
    (A, "customer_message", "c1", None, 1, 7.65, None),
    (A, "error_message", "c9", "o2", None, None, UNLISTED),
    (A, "error_message", None, "o3", None, None, ORPHAN),
]
ORDER_11, ORDER_12, ORDER_13, _ = (row[3:] for row in INPUT_TABLES["daily_orders"])
JAR, LID, DEAR_JAR, EARLY_LID, _ = (row[4:] for row in INPUT_TABLES["daily_items"])


def counts(*column_names: str) -> str:
    return ", ".join(f"{name} bigint" for name in column_names)


def totals(*prefixes: str) -> str:
    return ", ".join(f"{prefix}_total {MONEY}" for prefix in prefixes)


def to_compact_json(value: object) -> str:
    return json.dumps(value, separators=(",", ":"))


def error(customer_reference: str | None, order_reference: str, message: str) -> dict:
    return {
        "type": "error_message",
        "customer_reference": customer_reference,
        "order_reference": order_reference,
        "message": message,
    }


def build_compact_summary_row(
    batch_date, customer_reference: str, total_price: str
) -> tuple:
    payload = f'{{"customer_reference":"{customer_reference}","total_amount_spent":{total_price},"number_of_orders":1}}'
    return (
        batch_date,
        "summary",
        customer_reference,
        float(total_price),
        1,
        None,
        payload,
    )


def build_compact_error_row(customer_reference: str | None, message: str) -> tuple:
    payload = to_compact_json(
        {"customer_reference": customer_reference, "error_message": message}
    )
    return A, "error", customer_reference, None, None, message, payload


def build_routed_rows(batch_date, envelope_id: str, payload: str) -> list[tuple]:
    message_type = json.loads(payload)["type"]
    return [
        (
            "sqs",
            batch_date,
            message_type,
            "results",
            to_compact_json({"Id": envelope_id, "MessageBody": payload}),
        ),
        (
            "amqp",
            batch_date,
            message_type,
            "data_queue" if message_type == "customer_message" else "data_queue_error",
            payload,
        ),
        ("mqtt", batch_date, message_type, f"{message_type}s", payload),
    ]


def build_summary_json(customer_reference: str, total_price: str) -> str:
    return f'{{"type":"customer_message","customer_reference":"{customer_reference}","orders":1,"total_price":{total_price}}}'


EXPECTED_RECONCILIATION = {
    "summary_all_orders": (
        f"{DATE}, {CUSTOMER}, {SPEND_FIELDS}",
        [(A, "c1", 1, 7.65), (B, "c9", 1, 10), (B, "c1", 1, 0)],
    ),
    "summary_matched": (
        f"{DATE}, {CUSTOMER}, {SPEND_FIELDS}",
        [(A, "c1", 1, 15.3), (B, "c9", 1, 10)],
    ),
    "summary_item_driven": (
        f"{DATE}, {CUSTOMER}, {SPEND_FIELDS}",
        [
            (A, "c1", 1, 7.65),
            (A, "c9", 1, 500),
            (A, "undefined", 1, 12),
            (B, "c9", 1, 10),
        ],
    ),
    "check_unknown_customer": (
        ERROR_SCHEMA,
        [(A, "error_message", "c9", "o2", UNLISTED)],
    ),
    "check_unknown_order": (ERROR_SCHEMA, [(A, "error_message", None, "o3", ORPHAN)]),
    "check_negative_price": (
        ERROR_SCHEMA,
        [(A, "error_message", None, "o1", NEGATIVE)],
    ),
    "check_undefined_customer": (
        ERROR_SCHEMA,
        [(A, "error_message", None, "o3", UNDEFINED)],
    ),
    "errors_referential": (
        ERROR_SCHEMA,
        [
            (A, "error_message", "c9", "o2", UNLISTED),
            (A, "error_message", None, "o3", ORPHAN),
        ],
    ),
    "errors_item_driven": (
        ERROR_SCHEMA,
        [
            (A, "error_message", None, "o1", NEGATIVE),
            (A, "error_message", None, "o3", UNDEFINED),
        ],
    ),
    "error_trace": (
        f"rule string, row_id bigint, {DATE}, {CUSTOMER}, {ORDER}, message string",
        [
            ("unknown_customer", 12, A, "c9", "o2", UNLISTED),
            ("unknown_order", 24, A, None, "o3", ORPHAN),
            ("negative_price", 22, A, None, "o1", NEGATIVE),
            ("undefined_customer", 24, A, None, "o3", UNDEFINED),
        ],
    ),
    "compact_messages": (
        f"{DATE}, kind string, {CUSTOMER}, total_amount_spent {MONEY}, number_of_orders bigint, "
        "error_message string, payload string",
        [
            build_compact_summary_row(A, "c1", "7.65"),
            build_compact_summary_row(B, "c9", "10.00"),
            build_compact_summary_row(B, "c1", "0.00"),
            build_compact_error_row("c9", UNLISTED),
            build_compact_error_row(None, ORPHAN),
        ],
    ),
    "route_messages": (
        f"transport string, {DATE}, type string, destination string, payload string",
        [
            *build_routed_rows(A, "c1", build_summary_json("c1", "7.65")),
            *build_routed_rows(B, "c9", build_summary_json("c9", "10.00")),
            *build_routed_rows(B, "c1", build_summary_json("c1", "0.00")),
            *build_routed_rows(A, "o2", to_compact_json(error("c9", "o2", UNLISTED))),
            *build_routed_rows(A, "o3", to_compact_json(error(None, "o3", ORPHAN))),
        ],
    ),
    "json_records_sink": (
        MESSAGE_SCHEMA,
        [
            *DAY_A_MESSAGES,
            (B, "customer_message", "c9", None, 1, 10, None),
            (B, "customer_message", "c1", None, 1, 0, None),
        ],
    ),
    "ordered_output": (
        f"{DATE}, seq bigint, section string, row_id bigint, {CUSTOMER}, {ORDER}",
        [
            (A, 1, "summary", 11, "c1", None),
            (A, 2, "unknown_customer", 12, "c9", "o2"),
            (A, 3, "unknown_order", 24, None, "o3"),
            (B, 1, "summary", 13, "c9", None),
            (B, 2, "summary", 14, "c1", None),
        ],
    ),
    "ordered_summaries": (
        f"{DATE}, profile string, seq bigint, {CUSTOMER}",
        [
            (A, "matched", 1, "c1"),
            *(
                (A, "item_driven", seq, customer_reference)
                for seq, customer_reference in enumerate(
                    ("c1", "c9", "undefined"), start=1
                )
            ),
            *((B, profile, 1, "c9") for profile in ("matched", "item_driven")),
        ],
    ),
    "json_array_export": (
        f"{DATE}, page_no bigint, record_count int, first_{ORDER}, last_{ORDER}, json_text string",
        [
            (
                A,
                1,
                2,
                "o2",
                "o3",
                to_compact_json(
                    [error("c9", "o2", UNLISTED), error(None, "o3", ORPHAN)]
                ),
            ),
            (B, 1, 0, None, None, "[]"),
        ],
    ),
}

EXPECTED_ROWS = {
    "semi_join_orders": (
        ORDER_SCHEMA,
        [row for row in INPUT_TABLES["daily_orders"] if row[0] != 12],
    ),
    "anti_join_orders": (ORDER_SCHEMA, [(12, A, "b", *ORDER_12)]),
    "anti_join_items": (ITEM_SCHEMA, [(24, A, "s", "o3", *EARLY_LID)]),
    "filter_negative": (ITEM_SCHEMA, [(22, A, "q", "o1", *LID)]),
    "join_orders_items": (
        f"{counts('order_row_id', 'item_row_id')}, {DATE}, id_x string, {ORDER_FIELDS}, id_y string, {ITEM_FIELDS}",
        [
            (11, 21, A, "a", *ORDER_11, "p", *JAR),
            (11, 22, A, "a", *ORDER_11, "q", *LID),
            (12, 23, A, "b", *ORDER_12, "r", *DEAR_JAR),
            (13, 25, B, "c", *ORDER_13, "p", *JAR),
        ],
    ),
    "matched_lines": (
        f"{counts('order_row_id', 'item_row_id', 'customer_row_id')}, {DATE}, id_x string, {ORDER_FIELDS}, "
        f"id_y string, {ITEM_FIELDS}, id string, {CUSTOMER_FIELDS}",
        [
            (11, 21, 1, A, "a", *ORDER_11, "p", *JAR, "1", "Ada", "Old", "Active"),
            (11, 22, 1, A, "a", *ORDER_11, "q", *LID, "1", "Ada", "Old", "Active"),
            (11, 21, 2, A, "a", *ORDER_11, "p", *JAR, "2", "Ada", "New", " ACTIVE"),
            (11, 22, 2, A, "a", *ORDER_11, "q", *LID, "2", "Ada", "New", " ACTIVE"),
            (13, 25, 5, B, "c", *ORDER_13, "p", *JAR, "9", "Cy", "Late", "Active"),
        ],
    ),
    "known_order_lines": (
        f"{counts('order_row_id', 'item_row_id')}, {DATE}, {CUSTOMER}, {ORDER}, {ITEM_FIELDS}",
        [
            (11, 21, A, "c1", "o1", *JAR),
            (11, 22, A, "c1", "o1", *LID),
            (13, 25, B, "c9", "o1", *JAR),
            (14, None, B, "c1", "o3", None, None, None),
        ],
    ),
    "lookup_first_order": (
        f"{counts('item_row_id', 'order_row_id')}, {DATE}, id string, {ORDER}, {ITEM_FIELDS}, {CUSTOMER}, "
        "order_status string, order_timestamp string",
        [
            (21, 11, A, "p", "o1", *JAR, "c1", "Shipped", DAY_A_NOON_EPOCH),
            (22, 11, A, "q", "o1", *LID, "c1", "Shipped", DAY_A_NOON_EPOCH),
            (23, 12, A, "r", "o2", *DEAR_JAR, "c9", "Pending", "0"),
            (24, None, A, "s", "o3", *EARLY_LID, None, None, None),
            (25, 13, B, "p", "o1", *JAR, "c9", "Returned", DAY_A_NOON_EPOCH),
        ],
    ),
    "first_match_lines": (
        f"{counts('item_row_id', 'order_row_id', 'customer_row_id')}, {DATE}, id string, {ORDER}, {ITEM_FIELDS}, "
        f"{CUSTOMER}, order_status string, order_timestamp string, {CUSTOMER_FIELDS}",
        [
            (
                21,
                11,
                1,
                A,
                "1",
                "o1",
                *JAR,
                "c1",
                "Shipped",
                DAY_A_NOON_EPOCH,
                "Ada",
                "Old",
                "Active",
            ),
            (
                22,
                11,
                1,
                A,
                "1",
                "o1",
                *LID,
                "c1",
                "Shipped",
                DAY_A_NOON_EPOCH,
                "Ada",
                "Old",
                "Active",
            ),
            (
                23,
                12,
                None,
                A,
                "r",
                "o2",
                *DEAR_JAR,
                "c9",
                "Pending",
                "0",
                None,
                None,
                None,
            ),
            (24, None, None, A, "s", "o3", *EARLY_LID, *[None] * 6),
            (
                25,
                13,
                5,
                B,
                "9",
                "o1",
                *JAR,
                "c9",
                "Returned",
                DAY_A_NOON_EPOCH,
                "Cy",
                "Late",
                "Active",
            ),
        ],
    ),
    "sum_by_key": (
        f"{DATE}, {ORDER}, item_rows bigint, total_price {MONEY}, {counts('invalid_prices', 'negative_prices')}",
        [
            (A, "o1", 2, 7.65, 0, 1),
            (A, "o2", 1, 500, 0, 0),
            (A, "o3", 1, 0, 1, 0),
            (B, "o1", 1, 10, 0, 0),
        ],
    ),
    "last_row_per_key": (
        f"entity string, {DATE}, reference string, row_id bigint, id string, {CUSTOMER}, {CUSTOMER_FIELDS}, "
        "order_status string, order_timestamp string",
        [
            ("customers", A, "c1", 2, "2", "c1", "Ada", "New", " ACTIVE", None, None),
            ("customers", A, "c2", 3, "3", "c2", "Bo", None, "Inactive", None, None),
            ("customers", B, "c1", 4, "2", "c1", "Ada", "New", "Suspended", None, None),
            ("customers", B, "c9", 5, "9", "c9", "Cy", "Late", "Active", None, None),
            (
                "orders",
                A,
                "o1",
                11,
                "a",
                "c1",
                None,
                None,
                None,
                "Shipped",
                DAY_A_NOON_EPOCH,
            ),
            ("orders", A, "o2", 12, "b", "c9", None, None, None, "Pending", "0"),
            (
                "orders",
                B,
                "o1",
                13,
                "c",
                "c9",
                None,
                None,
                None,
                "Returned",
                DAY_A_NOON_EPOCH,
            ),
            (
                "orders",
                B,
                "o3",
                14,
                "d",
                "c1",
                None,
                None,
                None,
                "Shipped",
                "2024-03-01",
            ),
        ],
    ),
    "collect_items_by_order": (
        f"{DATE}, {ORDER}, page_no bigint, item_count int, "
        "item_list array<struct<row_id:bigint,id:string,item_name:string,quantity:string,total_price:string>>",
        [
            (A, "o1", 1, 2, [(21, "p", *JAR), (22, "q", *LID)]),
            (A, "o2", 1, 1, [(23, "r", *DEAR_JAR)]),
            (A, "o3", 1, 1, [(24, "s", *EARLY_LID)]),
            (B, "o1", 1, 1, [(25, "p", *JAR)]),
        ],
    ),
    "split_blank_key": (
        f"row_id bigint, {DATE}, {ORDER}, {CUSTOMER}, side string",
        [
            *((row_id, A, "o1", "c1", "present") for row_id in (21, 22)),
            (23, A, "o2", "c9", "present"),
            (24, A, "o3", None, "blank"),
            (25, B, "o1", "c9", "present"),
        ],
    ),
    "parse_amount_strict": (
        f"row_id bigint, price_text string, status string, amount {PRICE}",
        [
            *((row_id, "10.00", "ok", 10) for row_id in (21, 25)),
            (22, "-2.345", "ok", -2.35),
            (23, "500", "ok", 500),
            (24, "12 net", "malformed", None),
        ],
    ),
    "parse_amount_lenient": (
        f"row_id bigint, price_text string, amount {PRICE}, is_negative boolean",
        [
            *((row_id, "10.00", 10, False) for row_id in (21, 25)),
            (22, "-2.345", -2.35, True),
            (23, "500", 500, False),
            (24, "12 net", 12, False),
        ],
    ),
}

EXPECTED_QUALITY = {
    "error_rates": (
        f"{DATE}, rule string, {counts('rows_checked', 'error_count')}, error_rate double, prior_rate double",
        [
            (A, "unknown_customer", 2, 1, 0.5, None),
            (B, "unknown_customer", 2, 0, 0, 0.5),
            *(
                (A, rule, 4, 1, 0.25, None)
                for rule in ("unknown_order", "negative_price", "undefined_customer")
            ),
            *(
                (B, rule, 1, 0, 0, 0.25)
                for rule in ("unknown_order", "negative_price", "undefined_customer")
            ),
        ],
    ),
    "error_audit_sample": (
        f"{DATE}, rule string, draw_no int, row_id bigint, {CUSTOMER}, {ORDER}, population bigint",
        [
            (A, "unknown_customer", 1, 12, "c9", "o2", 1),
            (A, "unknown_order", 1, 24, None, "o3", 1),
        ],
    ),
    "silent_gaps": (
        f"gap string, row_id bigint, {DATE}, {CUSTOMER}, {ORDER}",
        [
            ("customer_without_orders", 3, A, "c2", None),
            ("order_without_items", 14, B, "c1", "o3"),
        ],
    ),
    "duplicate_references": (
        f"entity string, {DATE}, reference string, {counts('row_count', 'variants', 'first_row_id', 'last_row_id')}",
        [("customers", A, "c1", 2, 2, 1, 2)],
    ),
    "repeated_item_rows": (
        f"first_row_id bigint, first_date date, {ORDER}, {counts('copies', 'day_count')}, {totals('surplus')}",
        [(21, A, "o1", 2, 2, 10)],
    ),
    "order_changes": (
        f"{ORDER}, {DATE}, previous_date date, old_customer string, new_customer string, old_status string, "
        "new_status string, change_kind string",
        [("o1", B, A, "c1", "c9", "shipped", "returned", "rebooked")],
    ),
    "order_export_lag": (
        f"{DATE}, {counts('order_rows', 'same_day', 'exported_late', 'dated_ahead', 'undated')}, max_days_late int",
        [(A, 2, 1, 0, 0, 1, 0), (B, 2, 0, 1, 1, 0, 1)],
    ),
    "feed_profile": (
        f"entity string, {DATE}, column_name string, "
        f"{counts('row_count', 'null_count', 'empty_count', 'padded_count', 'distinct_count')}, max_length int",
        [
            ("customers", A, "id", 3, 0, 0, 0, 3, 1),
            ("customers", A, "first_name", 3, 0, 0, 0, 2, 3),
            ("customers", A, "last_name", 3, 1, 0, 0, 2, 3),
            ("customers", A, "customer_reference", 3, 0, 0, 0, 2, 2),
            ("customers", A, "status", 3, 0, 0, 1, 3, 8),
        ],
    ),
    "price_outliers": (
        f"row_id bigint, {DATE}, item_name string, unit_price {PRICE}, median_unit_price {PRICE}, direction string",
        [(23, A, "jar", 500, 5, "high")],
    ),
    "orphan_items_resolved": (
        f"{DATE}, {ORDER}, {counts('item_rows', 'order_row_id')}, order_date date, days_apart int, {CUSTOMER}",
        [(A, "o3", 1, 14, B, 1, "c1")],
    ),
    "unknown_customers_resolved": (
        f"row_id bigint, {DATE}, {CUSTOMER}, {ORDER}, listed_before date, listed_after date, last_status string, "
        "verdict string",
        [(12, A, "c9", "o2", None, B, None, "listed_later")],
    ),
    "linked_customer_accounts": (
        f"{CUSTOMER}, group_reference string, {counts('group_size', 'group_orders')}",
        [("c1", "c1", 2, 3), ("c9", "c1", 2, 3)],
    ),
}

EXPECTED_SPENDING = {
    "summary_with_quarantine": (
        f"{DATE}, {CUSTOMER}, {SPEND_FIELDS}, invalid_prices bigint",
        [(A, "c1", 1, 7.65, 0), (B, "c9", 1, 10, 0), (B, "c1", 1, 0, 0)],
    ),
    "profile_comparison": (
        f"{DATE}, {CUSTOMER}, all_count bigint, {totals('all')}, matched_count bigint, {totals('matched')}, "
        f"item_count bigint, {totals('item')}, agree boolean",
        [
            (A, "c1", 1, 7.65, 1, 15.3, 1, 7.65, False),
            (A, "c9", None, None, None, None, 1, 500, False),
            (A, "undefined", None, None, None, None, 1, 0, False),
            (B, "c9", 1, 10, 1, 10, 1, 10, True),
            (B, "c1", 1, 0, None, None, None, None, False),
        ],
    ),
    "spend_control_totals": (
        f"{DATE}, {counts('item_rows', 'invalid_prices')}, "
        f"{totals('item', 'orphan', 'unlisted', 'counted', 'repeat', 'reported')}",
        [(A, 4, 1, 507.65, 0, 500, 7.65, 0, 7.65), (B, 1, 0, 10, 0, 0, 10, 0, 10)],
    ),
    "period_summary": (
        f"{CUSTOMER}, {SPEND_FIELDS}",
        [("c9", 2, 507.65), ("c1", 1, 0)],
    ),
    "running_customer_spend": (
        f"{DATE}, {CUSTOMER}, {SPEND_FIELDS}, {totals('week')}, orders_to_date bigint, total_to_date {MONEY}, "
        "days_since_previous int",
        [
            (A, "c1", 1, 7.65, 7.65, 1, 7.65, None),
            (B, "c1", 1, 0, 7.65, 2, 7.65, 1),
            (B, "c9", 1, 10, 10, 1, 10, None),
        ],
    ),
    "top_customers": (
        f"{DATE}, place int, {CUSTOMER}, {SPEND_FIELDS}, spend_share double",
        [(A, 1, "c1", 1, 7.65, 1), (B, 1, "c9", 1, 10, 1), (B, 2, "c1", 1, 0, 0)],
    ),
    "spend_by_status": (
        f"{DATE}, order_status string, customer_status string, {counts('order_count', 'customer_count')}, "
        f"total_price {MONEY}",
        [
            (A, "shipped", "active", 1, 1, 7.65),
            (B, "returned", "active", 1, 1, 10),
            (B, "shipped", "suspended", 1, 1, 0),
        ],
    ),
    "item_summary": (
        f"item_name string, {counts('line_count', 'order_count', 'units')}, total_price {MONEY}, {totals('refund')}",
        [("jar", 3, 2, 5, 520, 0), ("lid", 2, 2, 1, -2.35, -2.35)],
    ),
    "customer_history": (
        f"{CUSTOMER}, version_no int, {CUSTOMER_FIELDS}, valid_from date, valid_to date, days_listed bigint",
        [
            ("c1", 1, "Ada", "New", " ACTIVE", A, B, 1),
            ("c1", 2, "Ada", "New", "Suspended", B, None, 1),
            ("c2", 1, "Bo", "", "Inactive", A, None, 1),
            ("c9", 1, "Cy", "Late", "Active", B, None, 1),
        ],
    ),
}

EXPECTED_UPLOADS = {
    "bucket_run": (
        f"{BATCH_FIELDS}, {CUSTOMER}, {SPEND_FIELDS}",
        [("shop", A, "c1", 1, 7.5)],
    ),
    "ingest_extra_columns": (
        f"{BATCH_FIELDS}, {counts('order_no', 'item_no', 'customer_no')}, {CUSTOMER}, {ORDER}, "
        "fields array<struct<name:string,value:string>>",
        [
            ("shop", A, 1, 1, 1, "c1", "o1", [("note", "gift"), ("total_price", "5")]),
            (
                "shop",
                A,
                1,
                2,
                1,
                "c1",
                "o1",
                [("note", "gift"), ("total_price", "2.5")],
            ),
        ],
    ),
    "object_store_scan": (
        f"bucket_name string, object_key string, record_no bigint, {CUSTOMER}, {ORDER}, total_price string",
        [
            ("shop", "customers_28022024.csv", 1, "c1", "", ""),
            ("shop", "orders_28022024.csv", 1, "c1", "o1", ""),
            ("shop", "orders_28022024.csv", 2, "c9", "o2", ""),
            ("shop", "items_28022024.csv", 1, "", "o1", "5"),
            ("shop", "items_28022024.csv", 2, "", "o1", "2.5"),
        ],
    ),
    "csv_scan_text": (
        f"{counts('upload_id', 'record_no')}, column_name string, value string",
        [
            (1, 1, "customer_reference", "c1"),
            *(
                (2, 1, *cell)
                for cell in (
                    ("order_reference", "o1"),
                    ("customer_reference", "c1"),
                    ("note", "gift"),
                )
            ),
            *(
                (2, 2, *cell)
                for cell in (
                    ("order_reference", "o2"),
                    ("customer_reference", "c9"),
                    ("note", None),
                )
            ),
            *(
                (upload_id, record_no, "order_reference", "o1")
                for upload_id in (3, 4)
                for record_no in (1, 2)
            ),
            *((upload_id, 1, "total_price", "5") for upload_id in (3, 4)),
            (3, 2, "total_price", "1"),
            (4, 2, "total_price", "2.5"),
        ],
    ),
    "csv_scan_inferred": (
        f"upload_id bigint, column_name string, inferred_type string, {counts('record_count', 'missing_count')}, "
        "min_value double, max_value double",
        [
            (1, "customer_reference", "string", 1, 0, None, None),
            (2, "customer_reference", "string", 2, 0, None, None),
            (2, "note", "string", 2, 1, None, None),
            *(
                (upload_id, "order_reference", "string", 2, 0, None, None)
                for upload_id in (2, 3, 4)
            ),
            (3, "total_price", "bigint", 2, 0, 1, 5),
            (4, "total_price", "double", 2, 0, 2.5, 5),
        ],
    ),
    "batch_input_check": (
        f"{BATCH_FIELDS}, entity string, file_name string, upload_id bigint, status string, missing_columns string, "
        "batch_ok boolean",
        [
            ("shop", A, "customers", "customers_28022024.csv", 1, "ok", None, True),
            ("shop", A, "orders", "orders_28022024.csv", 2, "ok", None, True),
            ("shop", A, "items", "items_28022024.csv", 4, "ok", None, True),
            (
                "shop",
                B,
                "customers",
                "customers_29022024.csv",
                None,
                "missing",
                None,
                False,
            ),
            ("shop", B, "orders", "orders_29022024.csv", None, "missing", None, False),
            (
                "shop",
                B,
                "items",
                "items_29022024.csv",
                5,
                "missing_columns",
                "total_price",
                False,
            ),
        ],
    ),
    "bucket_inventory": (
        f"bucket_name string, object_key string, entity string, {DATE}, upload_id bigint, uploaded_at timestamp, "
        f"{counts('size_bytes', 'upload_count', 'distinct_contents')}",
        [
            (
                "shop",
                "customers_28022024.csv",
                "customers",
                A,
                1,
                make_timestamp(1),
                22,
                1,
                1,
            ),
            (
                "shop",
                "orders_28022024.csv",
                "orders",
                A,
                2,
                make_timestamp(2),
                57,
                1,
                1,
            ),
            ("shop", "items_28022024.csv", "items", A, 4, make_timestamp(26), 43, 2, 2),
            ("shop", "items_29022024.csv", "items", B, 5, make_timestamp(27), 21, 1, 1),
        ],
    ),
    "batch_arrival_report": (
        f"{BATCH_FIELDS}, first_at timestamp, complete_at timestamp, {counts('early_uploads', 'later_uploads')}, "
        "days_late int, on_time boolean",
        [
            ("shop", A, make_timestamp(1), make_timestamp(25), 2, 1, 1, False),
            ("shop", B, make_timestamp(27), None, 1, 0, None, False),
        ],
    ),
    "header_changes": (
        f"bucket_name string, entity string, {DATE}, previous_date date, added_columns array<string>, "
        "removed_columns array<string>",
        [("shop", "items", B, A, ["note"], ["total_price"])],
    ),
    "upload_corrections": (
        f"{counts('upload_id', 'previous_upload_id')}, bucket_name string, object_key string, "
        f"{counts('records_kept', 'records_added', 'records_removed')}",
        [(4, 3, "shop", "items_28022024.csv", 1, 1, 1)],
    ),
    "correction_summary_delta": (
        f"{BATCH_FIELDS}, {CUSTOMER}, change_kind string, old_count bigint, {totals('old')}, "
        f"new_count bigint, {totals('new')}",
        [("shop", A, "c1", "changed", 1, 6, 1, 7.5)],
    ),
}

EXPECTED_STREAMS = {
    "stream_on_arrival": (MESSAGE_SCHEMA, DAY_A_MESSAGES),
    "stream_bucket_corrections": (
        f"{BATCH_FIELDS}, {CUSTOMER}, {ORDER}, message string",
        [("shop", A, "c9", "o2", UNLISTED)],
    ),
    "stream_consume_messages": (
        "message_id string, sent_at timestamp, body string",
        set(INPUT_TABLES["queue_messages"]),
    ),
    "stream_decode_messages": (
        f"message_id string, sent_at timestamp, enveloped boolean, envelope_id string, type string, {CUSTOMER}, "
        f"{ORDER}, order_count bigint, total_price double, message string",
        [
            (
                "m1",
                make_timestamp(1),
                False,
                None,
                "customer_message",
                "c1",
                None,
                2,
                7.5,
                None,
            ),
            (
                "m2",
                make_timestamp(2),
                True,
                "c1",
                "customer_message",
                "c1",
                None,
                3,
                9,
                None,
            ),
            (
                "m3",
                make_timestamp(2.5),
                False,
                None,
                "error_message",
                None,
                "o3",
                None,
                None,
                "Lost.",
            ),
            (
                "m4",
                make_timestamp(3),
                False,
                None,
                "invalid",
                None,
                None,
                None,
                None,
                None,
            ),
        ],
    ),
    "stream_latest_summaries": (
        f"sent_date date, {CUSTOMER}, message_id string, order_count bigint, total_price double, versions bigint",
        [(A, "c1", "m2", 3, 9, 2)],
    ),
    "stream_error_counts": (
        f"hour_start timestamp, message string, {counts('error_count', 'with_customer')}, first_at timestamp, "
        "last_at timestamp",
        [(make_timestamp(2), "Lost.", 1, 0, make_timestamp(2.5), make_timestamp(2.5))],
    ),
    "stream_customer_spend": (
        f"{DATE}, {CUSTOMER}, {counts('order_count', 'item_rows')}, total_price {MONEY}",
        [
            (A, "c1", 1, 2, 7.65),
            (A, "c9", 1, 1, 500),
            (A, "undefined", 1, 1, 12),
            (B, "c9", 1, 1, 10),
        ],
    ),
    "stream_order_item_match": (
        f"{counts('item_row_id', 'order_row_id')}, item_date date, order_date date, {ORDER}, {CUSTOMER}",
        [
            *(
                (item_row_id, 11, item_date, A, "o1", "c1")
                for item_row_id, item_date in ((21, A), (22, A), (25, B))
            ),
            *(
                (item_row_id, 13, item_date, B, "o1", "c9")
                for item_row_id, item_date in ((21, A), (22, A), (25, B))
            ),
            (23, 12, A, A, "o2", "c9"),
            (24, 14, A, B, "o3", "c1"),
        ],
    ),
    "delivery_audit": (
        f"sent_date date, body string, {counts('sent_count', 'stored_count', 'missing_count', 'surplus_count')}",
        [(A, ERROR_BODY, 2, 1, 1, 0), (A, INJECTION_BODY, 0, 1, 0, 1)],
    ),
}

EXPECTED_STORED_TABLES = {
    "typed_tables_load": (
        f"entity string, row_id bigint, {DATE}, {counts('id', 'order_timestamp')}, quantity int, "
        f"total_price {PRICE}, bad_columns string",
        [
            ("customers", 5, B, 9, None, None, None, ""),
            ("orders", 11, A, None, int(DAY_A_NOON_EPOCH), None, None, "id"),
            ("orders", 14, B, None, None, None, None, "id,order_timestamp"),
            ("items", 22, A, None, None, 1, -2.35, "id"),
            ("items", 24, A, None, None, None, None, "id,quantity,total_price"),
        ],
    ),
    "backfill_resume": (
        f"{DATE}, {CUSTOMER}, {SPEND_FIELDS}, attempt int",
        [(A, "c1", 1, 7.65, 1), (B, "c9", 1, 10, 2), (B, "c1", 1, 0, 2)],
    ),
    "customer_totals_upsert": (
        f"{CUSTOMER}, {SPEND_FIELDS}, active_days bigint, first_date date, last_date date",
        [("c1", 2, 7.65, 2, A, B), ("c9", 1, 10, 1, B, B)],
    ),
    "customer_master_upsert": (
        f"{CUSTOMER}, id string, {CUSTOMER_FIELDS}, first_date date, last_date date",
        [
            ("c1", "2", "Ada", "New", "Suspended", A, B),
            ("c2", "3", "Bo", None, "Inactive", A, A),
            ("c9", "9", "Cy", "Late", "Active", B, B),
        ],
    ),
    "order_book_upsert": (
        f"{ORDER}, {CUSTOMER}, order_status string, last_date date, line_count bigint, total_price {MONEY}",
        [
            ("o1", "c9", "Returned", B, 2, 7.65),
            ("o2", "c9", "Pending", A, 1, 500),
            ("o3", "c1", "Shipped", B, 1, 0),
        ],
    ),
}

EXPECTED_RESULTS = (
    EXPECTED_RECONCILIATION
    | EXPECTED_ROWS
    | EXPECTED_QUALITY
    | EXPECTED_SPENDING
    | EXPECTED_UPLOADS
    | EXPECTED_STREAMS
    | EXPECTED_STORED_TABLES
)
# These queries return many rows, so the expected results cover only a filtered subset.
RESULT_FILTERS = {
    "feed_profile": f"entity = 'customers' AND batch_date = '{A}'",
    "typed_tables_load": "row_id IN (5, 11, 14, 22, 24)",
}


def plain(value: object) -> object:
    """Normalize a value for comparison by converting numbers to rounded floats, and structs and arrays to tuples."""
    if isinstance(value, dict | list | tuple):
        return tuple(map(plain, value.values() if isinstance(value, dict) else value))
    return round(float(value), 9) if isinstance(value, int | float | Decimal) else value


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future of (schema, rows) per query. Queries run concurrently because one alone leaves most cores idle."""
    data_dir = tmp_path_factory.mktemp("worked")
    for table, rows in INPUT_TABLES.items():
        append_part_file(data_dir, table, rows)

    def run_query(name: str) -> tuple[str, list[dict]]:
        result_df = catalogue()[name](spark, str(data_dir))
        return (
            ", ".join(map(" ".join, result_df.dtypes)),
            result_df.filter(RESULT_FILTERS.get(name, "true")).toArrow().to_pylist(),
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_schema_and_rows(results, name):
    (actual_schema, actual_rows), (expected_schema, expected_rows) = (
        results[name].result(),
        EXPECTED_RESULTS[name],
    )
    assert actual_schema == expected_schema
    assert Counter(map(plain, actual_rows)) == Counter(map(plain, expected_rows))


def test_frequent_item_sets_min_support_ignores_duplicate_line_items(spark, tmp_path):
    baskets = (
        [["cup", "jar", "lid"]] * 10 + [["jar", "lid"]] + [["cup", "mug", "mug"]] * 9
    )
    line_items = [
        (f"o{order_index}", item_name)
        for order_index, basket in enumerate(baskets)
        for item_name in basket
    ]
    append_part_file(
        tmp_path,
        "daily_items",
        [
            (row_id, A, "1", *line_item, "1", "1")
            for row_id, line_item in enumerate(line_items)
        ],
    )
    for table in ("daily_customers", "daily_orders"):
        append_part_file(tmp_path, table, [])
    result_df = catalogue()["frequent_item_sets"](spark, str(tmp_path))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "string",
        "string",
        "bigint",
        "double",
    ]
    assert sorted(result_df.collect()) == [
        ("cup", "jar", "", 10, 0.5),
        ("cup", "jar", "lid", 10, 0.5),
        ("cup", "lid", "", 10, 0.5),
        ("jar", "lid", "", 11, 0.55),
    ]
