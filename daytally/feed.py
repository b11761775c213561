"""The data model: customers, orders and items that arrive in daily batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from daytally.functions.text import null_to_empty

# Expected and required columns of the three export files.
FIELDS = {
    "customers": ("id", "first_name", "last_name", "customer_reference", "status"),
    "orders": (
        "id",
        "customer_reference",
        "order_status",
        "order_reference",
        "order_timestamp",
    ),
    "items": ("id", "order_reference", "item_name", "quantity", "total_price"),
}
REQUIRED_FIELDS = {
    "customers": ("customer_reference",),
    "orders": ("customer_reference", "order_reference"),
    "items": ("order_reference", "total_price"),
}
ENTITIES = tuple(FIELDS)
# Map column (name to raw value) that holds a file's extra columns when the source is configured to keep them.
EXTRA, EXTRA_TYPE = "extra", "map<string, string>"
REFERENCES = ("customer_reference", "order_reference")


@dataclass(frozen=True)
class Feed:
    """Customers, orders and items for any number of batches, as three DataFrames of raw strings.

    Each DataFrame has the `batch` columns, a `row_id` that preserves file order within a batch, and its
    entity's `FIELDS`. References are never null, so a null after a join always indicates an unmatched row.
    They come first in the join keys because Spark sorts fastest when the leading column has high cardinality.
    """

    customers: DataFrame
    orders: DataFrame
    items: DataFrame
    batch: tuple[str, ...] = ("batch_date",)

    @classmethod
    def of(
        cls,
        entity_dfs: Mapping[str, DataFrame],
        batch_cols: Sequence[str] = ("batch_date",),
    ) -> Feed:
        """Build a feed from one DataFrame per entity, replacing null references with empty strings."""
        # Spark infers this filter for only some join inputs. Applying it to all lets identical shuffles be reused.
        batch_not_null = " AND ".join(f"{name} IS NOT NULL" for name in batch_cols)
        normalized_dfs = {
            entity: entity_dfs[entity]
            .filter(batch_not_null)
            .withColumns(
                {name: null_to_empty(name) for name in REFERENCES if name in fields}
            )
            for entity, fields in FIELDS.items()
        }
        return cls(**normalized_dfs, batch=tuple(batch_cols))

    def entity(self, name: str) -> DataFrame:
        """Return the DataFrame for one of the `ENTITIES`."""
        return {
            "customers": self.customers,
            "orders": self.orders,
            "items": self.items,
        }[name]

    @property
    def customer_key(self) -> list[str]:
        return ["customer_reference", *self.batch]

    @property
    def order_key(self) -> list[str]:
        return ["order_reference", *self.batch]

    def batches(self) -> DataFrame:
        """Return the distinct batch keys across all three DataFrames."""
        customers, orders, items = (
            df.select(*self.batch) for df in (self.customers, self.orders, self.items)
        )
        return customers.union(orders).union(items).distinct()


class FileProblem(NamedTuple):
    """An input file validation error: 'missing', 'undecodable', 'unclosed_quote', 'empty' or 'missing_columns'."""

    file_name: str
    status: str
    missing_columns: tuple[str, ...] = ()

    def __str__(self) -> str:
        if self.missing_columns:
            return f"{self.file_name} lacks {', '.join(self.missing_columns)}"
        if self.status == "unclosed_quote":
            return f"{self.file_name} has a quote that is never closed"
        return f"{self.file_name} is {self.status}"


class FeedReadResult(NamedTuple):
    """The `feed` for the `days` that passed validation, and the `problems` for all other requested days."""

    feed: Feed
    days: list[date]
    problems: dict[date, list[FileProblem]]


class FeedSource(Protocol):
    """Source of input batches for the daily jobs."""

    spark: SparkSession

    def days(self) -> list[date]:
        """Return the dates for which the source has any data, in ascending order."""

    def intake(self, days: Sequence[date]) -> FeedReadResult:
        """Validate the inputs for the given days and read the days that pass."""
