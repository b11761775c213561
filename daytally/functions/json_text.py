"""Serialize JSON records and parse untrusted JSON with strict type checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "daytally_end_of_text"


def encode(value: Column) -> Column:
    """Serialize a struct or array to JSON, including null fields."""
    return F.to_json(value, KEEP_NULLS)


def wrap_in_envelope(envelope_id: Column, record: Column) -> Column:
    """Wrap a serialized JSON record as `{"Id": ..., "MessageBody": "<record>"}`."""
    return encode(F.struct(envelope_id.alias("Id"), record.alias("MessageBody")))


def with_object_fields(
    df: DataFrame, output_col: str, text: Column, fields: Sequence[str]
) -> DataFrame:
    """Add `output_col`, a struct of a JSON object's `fields` as variants, or null if `text` is not a valid object.

    `from_json` stops after the first value and returns partial results for truncated input. To detect both,
    the text is parsed as the first of two array elements and accepted only if the second, a sentinel, is reached.
    The sentinel holds the text's SHA-256, so it cannot be forged: the text cannot contain its own hash.

    The result goes through a generator (`explode_outer`) so that downstream filters do not re-parse the text.
    """
    variant_schema = ", ".join(f"`{field}`: variant" for field in fields)
    checksum = F.sha2(text, 256)
    with_sentinel = F.concat(
        F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":"'), checksum, F.lit('"}]')
    )
    parsed = F.from_json(
        with_sentinel,
        f"array<struct<{variant_schema}, {_END_SENTINEL}: string>>",
        _STRICT_JSON_OPTIONS,
    )
    validated = F.when(
        F.get(output_col, 1)[_END_SENTINEL] == checksum, F.slice(output_col, 1, 1)
    )
    return df.withColumn(output_col, parsed).withColumn(
        output_col, F.explode_outer(validated)
    )


def coalesce_variants(*values: Column) -> Column:
    """Return the first variant that is neither SQL null nor JSON null."""
    return F.coalesce(*(F.when(~F.is_variant_null(value), value) for value in values))


def as_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer in range; otherwise return null, even for "2" and 2.0."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number; otherwise return null."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)"),
        value.try_cast("double"),
    )
