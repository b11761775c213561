"""Decode queue messages of any layout, with or without an envelope, into a common typed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.json_text import (
    as_integer,
    as_number,
    as_string,
    coalesce_variants,
    with_object_fields,
)
from daytally.plans.messages import ERROR, SUMMARY

INVALID = "invalid"

# Field aliases used by the different layouts, in order of precedence.
_COUNT_FIELDS = ("orders", "order_count", "number_of_orders", "order_reference")
_TOTAL_FIELDS = ("total_price", "total_amount_spent")
_TEXT_FIELDS = ("message", "error_message")


def with_record_fields(messages: DataFrame) -> DataFrame:
    """Parse each `body` into columns, with null for fields that are missing or have the wrong JSON type.

    Adds `enveloped`, `envelope_id`, `customer_reference`, `order_reference`, `order_count`, `total_price`,
    `message` and `is_summary`, which is true if the record has a customer, a count and a total.
    """
    field_names = [
        "Id",
        "MessageBody",
        "customer_reference",
        *_COUNT_FIELDS,
        *_TOTAL_FIELDS,
        *_TEXT_FIELDS,
    ]
    outer_df = with_object_fields(messages, "_outer", F.col("body"), field_names)
    unwrapped_df = outer_df.withColumn(
        "_content", as_string(F.col("_outer.MessageBody"))
    )
    parsed_df = with_object_fields(
        unwrapped_df, "_inner", F.col("_content"), field_names
    )

    is_enveloped = F.isnotnull("_content")
    parsed_df = parsed_df.withColumn(
        "_record", F.when(is_enveloped, F.col("_inner")).otherwise(F.col("_outer"))
    )
    record = F.col("_record")
    fields = {
        "enveloped": is_enveloped,
        "envelope_id": F.when(is_enveloped, as_string(F.col("_outer.Id"))),
        "customer_reference": as_string(record["customer_reference"]),
        "order_reference": as_string(record["order_reference"]),
        "order_count": as_integer(
            coalesce_variants(*(record[name] for name in _COUNT_FIELDS))
        ),
        "total_price": as_number(
            coalesce_variants(*(record[name] for name in _TOTAL_FIELDS))
        ),
        "message": F.coalesce(*(as_string(record[name]) for name in _TEXT_FIELDS)),
    }
    has_customer, has_count, has_total = map(
        F.isnotnull, ("customer_reference", "order_count", "total_price")
    )
    is_summary = has_customer & has_count & has_total
    return parsed_df.withColumns(fields).select(
        *messages.columns, *fields, is_summary.alias("is_summary")
    )


def decode(messages: DataFrame) -> DataFrame:
    """Apply `with_record_fields`, infer `type` from the parsed fields alone, and null out fields it does not use."""
    is_summary = F.col("is_summary")
    is_error = ~is_summary & F.col("message").isNotNull()
    field_conditions = {
        "customer_reference": is_summary | is_error,
        "order_reference": is_error,
        "order_count": is_summary,
        "total_price": is_summary,
        "message": is_error,
    }
    columns = {
        name: F.when(condition, F.col(name))
        for name, condition in field_conditions.items()
    }
    message_type = F.when(is_summary, SUMMARY).when(is_error, ERROR).otherwise(INVALID)
    return (
        with_record_fields(messages)
        .withColumns({"type": message_type, **columns})
        .drop("is_summary")
    )
