"""Parse CSV file contents stored in a column, where each file has its own header.

Spark's CSV reader requires paths and the same column order in every file, and `from_csv` requires a single
record and a fixed schema. These expressions split RFC 4180 text into records and fields instead. The regex
quantifiers are possessive, so matching never backtracks and long fields cannot overflow the stack.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_CLOSED_FIELD_PATTERN = r'(?:"[^"]*+")*+(?!")[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\ufeff"


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes and strip any leading byte-order mark. Return null for invalid UTF-8."""
    text = content.cast("string")
    return F.when(F.is_valid_utf8(text), strip_byte_order_mark(text))


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte-order mark, if present."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def parse_header(prefix: str) -> list[str] | None:
    """Parse column names from the start of a file. Return None unless a line break terminates the header."""
    match = re.match(
        rf"{_BYTE_ORDER_MARK}?+[\r\n]*+({_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+)[\r\n]",
        prefix,
    )
    fields = (
        re.findall(r'(?:"((?:[^"]++|"")*+)")?+([^,]*+),', f"{match[1]},")
        if match
        else None
    )
    return fields and [
        quoted.replace('""', '"') + unquoted for quoted, unquoted in fields
    ]


def header_names(text: Column) -> Column:
    """Return the column names from the first record, or null if there are no records."""
    header = F.regexp_substr(text, F.lit(_RECORD_PATTERN))
    return F.transform(raw_fields(header), unquote)


def nullify_duplicate_headers(names: Column) -> Column:
    """Replace duplicate header names with null, keeping the last occurrence."""
    return F.transform(
        names, lambda name, index: F.when(last_index(names, name) == index, name)
    )


def last_index(names: Column, name: Column | str) -> Column:
    """Return the zero-based index of the last occurrence of `name` in a header, or null if not found."""
    return (
        F.size(names) - F.nullif(F.array_position(F.reverse(names), name), F.lit(0))
    ).cast("int")


def records(text: Column) -> Column:
    """Split CSV text into an array of records, including the header. Skip empty lines; keep quoted line breaks."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def is_whole_record(line: Column) -> Column:
    """Check whether a line ends outside quotes, meaning the record does not continue on the next line."""
    field_pattern = r'(?:"[^"]*+")*+(?!")[^,]*+'
    return ~line.contains('"') | line.rlike(
        rf"\A{field_pattern}(?:,{field_pattern})*+\z"
    )


def raw_fields(record: Column) -> Column:
    """Split a record into an array of fields. Quotes are kept so that callers `unquote` only the fields they use."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    stripped = F.regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1")
    return F.when(
        field.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
    ).otherwise(field)
