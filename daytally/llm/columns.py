"""Column expressions shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitized, non-null `text`."""
    return documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )


def is_finite_vector(column_name: str) -> Column:
    """Check that an array is non-null and contains no null, NaN or infinite values."""
    is_finite = F.forall(
        column_name,
        lambda component: F.coalesce(F.abs(component) < math.inf, F.lit(False)),
    )
    return F.coalesce(is_finite, F.lit(False))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def hash_partition_id(
    num_partitions: Column | int, *key_columns: Column | str
) -> Column:
    """Return a partition id from 0 to `num_partitions - 1`, hashed from the keys so task retries are deterministic."""
    return F.pmod(F.xxhash64(*key_columns), F.lit(num_partitions))
