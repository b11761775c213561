"""The schema of summary and error messages, and the JSON layouts that consumers expect."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.amounts import TOTAL_TYPE
from daytally.functions.json_text import encode
from daytally.operators.reshape import union_by_name

# The values of a message's `type`, in the order in which a day's messages are sent.
SUMMARY = "customer_message"
ERROR = "error_message"
MESSAGE_TYPES = (SUMMARY, ERROR)

# The schema shared by both message types. Columns that a type does not use are null.
MESSAGE_COLUMNS = {
    "type": "string",
    "customer_reference": "string",
    "order_reference": "string",
    "order_count": "bigint",
    "total_price": TOTAL_TYPE,
    "message": "string",
}


@dataclass(frozen=True)
class MessageLayout:
    """An ordered mapping from JSON field names to message columns for each message type."""

    summary: Mapping[str, str]
    error: Mapping[str, str]

    def of_type(self, message_type: str) -> Mapping[str, str]:
        return {SUMMARY: self.summary, ERROR: self.error}[message_type]

    def fields(self, message_type: str) -> list[Column]:
        """Return the columns of a message type, aliased to their JSON field names."""
        return [
            F.col(column).alias(name)
            for name, column in self.of_type(message_type).items()
        ]

    def schema(self, message_type: str) -> str:
        """Return the DDL schema string for `fields`."""
        return ", ".join(
            f"{name} {MESSAGE_COLUMNS[column]}"
            for name, column in self.of_type(message_type).items()
        )

    def encode(self) -> Column:
        """Serialize a message of either type to a JSON string."""
        summary_json, error_json = (
            encode(F.struct(*self.fields(message_type)))
            for message_type in MESSAGE_TYPES
        )
        return F.when(F.col("type") == SUMMARY, summary_json).otherwise(error_json)

    def decode(self, df: DataFrame, json_col: str) -> DataFrame:
        """Add the `MESSAGE_COLUMNS` parsed from `json_col`, reversing `encode`. The layout must have a `type` field."""
        # For field names shared by both message types, use the error's string type, which can also hold a number.
        field_types = {
            name: MESSAGE_COLUMNS[column]
            for name, column in {**self.summary, **self.error}.items()
        }
        parsed_df = df.withColumn(
            "_json",
            F.from_json(json_col, ", ".join(map(" ".join, field_types.items()))),
        )

        def extract_column(column: str, field_mapping: Mapping[str, str]) -> Column:
            matches = (
                F.col("_json")[name]
                for name in field_mapping
                if field_mapping[name] == column
            )
            return next(matches, F.lit(None)).cast(MESSAGE_COLUMNS[column])

        is_summary = F.col("_json.type") == SUMMARY
        columns = (
            F.when(is_summary, extract_column(name, self.summary))
            .otherwise(extract_column(name, self.error))
            .alias(name)
            for name in MESSAGE_COLUMNS
        )
        return parsed_df.select(*df.columns, *columns)


def _fields(*field_names: str, **column_overrides: str) -> dict[str, str]:
    return {name: column_overrides.get(name, name) for name in field_names}


# Wire-format field names. The matched layout stores its order count in a field called order_reference.
_ERROR_FIELDS = _fields("type", "customer_reference", "order_reference", "message")
ALL_ORDERS_LAYOUT = MessageLayout(
    summary=_fields(
        "type", "customer_reference", "orders", "total_price", orders="order_count"
    ),
    error=_ERROR_FIELDS,
)
MATCHED_LAYOUT = MessageLayout(
    summary=_fields(
        "customer_reference",
        "order_reference",
        "total_price",
        "type",
        order_reference="order_count",
    ),
    error=_ERROR_FIELDS,
)
ITEM_DRIVEN_LAYOUT = MessageLayout(
    summary=_fields("customer_reference", "order_count", "total_price", "type"),
    error=_ERROR_FIELDS,
)
# Used for JSON array elements, regardless of the profile.
ARRAY_LAYOUT = MessageLayout(
    summary=_fields("type", "customer_reference", "order_count", "total_price"),
    error=_ERROR_FIELDS,
)
COMPACT_LAYOUT = MessageLayout(
    summary={
        "customer_reference": "customer_reference",
        "total_amount_spent": "total_price",
        "number_of_orders": "order_count",
    },
    error={"customer_reference": "customer_reference", "error_message": "message"},
)


def to_typed_messages(df: DataFrame, message_type: str) -> DataFrame:
    """Convert summaries or errors to messages by adding `type` and filling missing message columns with null."""
    missing_cols = {
        name: F.lit(None).cast(data_type)
        for name, data_type in MESSAGE_COLUMNS.items()
        if name not in df.columns
    }
    return df.withColumns({**missing_cols, "type": F.lit(message_type)})


def union_messages(
    summaries: DataFrame, errors: DataFrame, batch_cols: Sequence[str]
) -> DataFrame:
    """Union summaries and errors into one DataFrame with `batch_cols` and the `MESSAGE_COLUMNS`."""
    return union_by_name(
        [to_typed_messages(summaries, SUMMARY), to_typed_messages(errors, ERROR)]
    ).select(*batch_cols, *MESSAGE_COLUMNS)
