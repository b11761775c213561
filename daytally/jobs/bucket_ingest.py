"""Ingest files from multiple shops, preserving all columns, including those not known in advance."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.feed import FIELDS, REFERENCES
from daytally.functions import csv_text
from daytally.functions.text import null_to_empty
from daytally.operators.skew import skew_join
from daytally.session import cached, run_concurrently
from daytally.sources import uploads as objects
from daytally.sources.uploads import BATCH_KEY
from daytally.storage.table import Table

_REFERENCES_BY_ENTITY = {
    entity: [name for name in REFERENCES if name in fields]
    for entity, fields in FIELDS.items()
}
_BATCH_KEY_SCHEMA = "bucket_name string, batch_date date"
_OTHER_FIELDS_SCHEMA = "fields array<struct<name: string, value: string>>"


class BucketIngest:
    """Writes the tables `<output>/customers`, `orders` and `items`, and records invalid files in `failures`.

    Each row has a `record_no`, its reference columns, and all other columns in `fields`, in header order.
    This keeps the table schemas stable when shops add columns. For duplicate column names, the last one is used.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.tables = {}
        for entity, reference_cols in _REFERENCES_BY_ENTITY.items():
            columns = [
                _BATCH_KEY_SCHEMA,
                "record_no bigint",
                *(f"{name} string" for name in reference_cols),
                _OTHER_FIELDS_SCHEMA,
            ]
            self.tables[entity] = Table(spark, f"{output}/{entity}", ", ".join(columns))
        failure_schema = "file_name string, status string, missing_columns string"
        self.failures = Table(
            spark, f"{output}/failures", f"{_BATCH_KEY_SCHEMA}, {failure_schema}"
        )

    def run(self, uploads: DataFrame) -> None:
        """Overwrite all outputs with the latest files of each batch whose three files have their reference columns."""
        files = objects.get_latest_batch_files(uploads, _REFERENCES_BY_ENTITY)
        valid_files = files.filter("batch_ok")
        writes = [
            partial(table.replace, _parse_records(valid_files, entity))
            for entity, table in self.tables.items()
        ]
        writes.append(
            partial(
                self.failures.replace,
                objects.check_batches(files).filter(F.col("status") != "ok"),
            )
        )
        with cached(files):
            run_concurrently(uploads.sparkSession, *writes)

    def lines(self) -> DataFrame:
        """Join the stored orders, items and customers into one row per match, concatenating `fields` in that order.

        Field names shared by the order and item get the suffixes _x and _y, as do names shared with the customer.
        """
        customers, orders, items = (
            self.tables[f"{name}s"]
            .read()
            .withColumnsRenamed({"record_no": f"{name}_no", "fields": f"{name}_fields"})
            for name in ("customer", "order", "item")
        )
        join_kwargs = {"left_id": "order_no"}
        customer_orders = skew_join(
            orders,
            customers,
            ["customer_reference", *BATCH_KEY],
            right_id="customer_no",
            **join_kwargs,
        )
        order_lines = skew_join(
            customer_orders,
            items,
            ["order_reference", *BATCH_KEY],
            right_id="item_no",
            **join_kwargs,
        )
        order_lines = order_lines.withColumn(
            "fields", _merge_fields_with_suffixes("order_fields", "item_fields")
        )
        fields = _merge_fields_with_suffixes("fields", "customer_fields").alias(
            "fields"
        )
        return order_lines.select(
            *BATCH_KEY, "order_no", "item_no", "customer_no", *REFERENCES, fields
        )


def _parse_records(files: DataFrame, entity: str) -> DataFrame:
    reference_cols = _REFERENCES_BY_ENTITY[entity]

    def get_value(index: Column) -> Column:
        return null_to_empty(csv_text.unquote(F.get("fields", index)))

    named_fields = F.transform(
        "header",
        lambda name, index: F.struct(
            name.alias("name"), get_value(index).alias("value")
        ),
    )
    header = csv_text.nullify_duplicate_headers(F.col("header")).alias("header")
    return objects.data_records(
        files.filter(F.col("entity") == entity), [*BATCH_KEY, header]
    ).select(
        *BATCH_KEY,
        "record_no",
        *(
            get_value(csv_text.last_index(F.col("header"), name)).alias(name)
            for name in reference_cols
        ),
        F.filter(named_fields, lambda field: ~field["name"].isin(reference_cols)).alias(
            "fields"
        ),
    )


def _merge_fields_with_suffixes(left_col: str, right_col: str) -> Column:
    def suffix_shared_names(fields_col: str, other_col: str, suffix: str) -> Column:
        def rename(field: Column) -> Column:
            is_shared = F.array_contains(F.col(other_col)["name"], field["name"])
            return F.when(
                is_shared,
                field.withField("name", F.concat(field["name"], F.lit(suffix))),
            ).otherwise(field)

        return F.transform(fields_col, rename)

    return F.concat(
        suffix_shared_names(left_col, right_col, "_x"),
        suffix_shared_names(right_col, left_col, "_y"),
    )
