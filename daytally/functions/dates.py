"""Date helpers for batch file names (`<entity>_<ddMMyyyy>.csv`), order timestamps and UTC truncation."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures entity, day, month and year. The pattern behaves the same in Python and Java.
_FILE_NAME_PATTERN = (
    r"(customers|orders|items)_([0-9]{2})([0-9]{2})(?!0000)([0-9]{4})\.csv"
)
_ANCHORED_FILE_NAME_PATTERN = rf"\A{_FILE_NAME_PATTERN}\z"
_EPOCH_TIME_PATTERN = r"\A[1-9][0-9]{9}(?:[0-9]{3})?\z"
_ISO_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9:.]++Z?)?\z"


def file_name(entity: str, day: date) -> str:
    """Build the batch file name for an entity and date."""
    return f"{entity}_{day.day:02}{day.month:02}{day.year:04}.csv"


def parse_file_date(name: str) -> date | None:
    """Parse the date from a batch file name. Return None if the name does not match or the date is invalid."""
    match = re.fullmatch(_FILE_NAME_PATTERN, name)
    try:
        return date.fromisoformat(match.expand(r"\4-\3-\2")) if match else None
    except ValueError:
        return None


def batch_file_name(entity: Column, day: Column) -> Column:
    """Build the batch file name. Column equivalent of `file_name`."""
    return F.concat(entity, F.lit("_"), F.date_format(day, "ddMMyyyy"), F.lit(".csv"))


def batch_date_of(key: Column) -> Column:
    """Parse the date from a batch file name. Column equivalent of `parse_file_date`."""
    return F.when(
        key.rlike(_ANCHORED_FILE_NAME_PATTERN),
        F.regexp_replace(key, _ANCHORED_FILE_NAME_PATTERN, "$4-$3-$2").try_cast("date"),
    )


def extract_entity(key: Column) -> Column:
    """Extract the entity from a batch file name. Return null whenever `batch_date_of` does."""
    return F.when(batch_date_of(key).isNotNull(), F.substring_index(key, "_", 1))


def order_date(text: Column) -> Column:
    """Parse the UTC date from an `order_timestamp` in epoch seconds, milliseconds or ISO format; null if invalid.

    Epoch seconds must have ten digits, which distinguishes real timestamps since 2001 from 0 or truncated values.
    """
    prefix = F.left(text, F.lit(10))
    date_from_epoch = utc_date(F.timestamp_seconds(prefix.try_cast("bigint")))
    return F.when(text.rlike(_EPOCH_TIME_PATTERN), date_from_epoch).when(
        text.rlike(_ISO_TIME_PATTERN), prefix.try_cast("date")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)
