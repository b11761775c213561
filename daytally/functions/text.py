"""String normalization helpers that leave non-ASCII characters unchanged."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with '', since both represent an empty field in a CSV export."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace '' with null so that aggregates ignore it."""
    return F.nullif(text, F.lit(""))


def fold(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters. Null becomes ''."""
    return F.translate(F.trim(null_to_empty(text)), ascii_uppercase, ascii_lowercase)
