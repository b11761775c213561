"""Parse and aggregate prices and integers from raw strings.

Monetary values are always decimals. Each price is rounded to cents once (half away from zero), so totals
do not depend on how the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
PRICE_LIMIT = 10**15

NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER_PATTERN = r"[+-]?[0-9]++"
_SIMPLE_PRICE_PATTERN = r"\A-?[0-9]{1,15}+(?:\.[0-9]{1,2}+)?\z"


def strict_amount(text: Column) -> Column:
    """Parse the entire trimmed string as a price. Return null unless it is a number with magnitude below 10^15."""
    return _parse_amount(text, rf"\A\s*+({NUMBER_PATTERN})\s*+\z")


def optional_amount(text: Column) -> Column:
    """Like `strict_amount`, but treat a null or empty field as 0."""
    return F.when(text != "", strict_amount(text)).otherwise(F.lit(0).cast(PRICE_TYPE))


def required_amount(text: Column) -> Column:
    """Like `strict_amount`, but fail the job on an invalid price, quoting the value in the error."""
    display_value = F.coalesce(F.concat(F.lit("'"), text, F.lit("'")), F.lit("null"))
    return F.coalesce(
        strict_amount(text),
        F.raise_error(F.concat(F.lit("Not a valid price: "), display_value)),
    )


def price_status(text: Column, amount: Column) -> Column:
    """Classify a price as 'ok', 'blank' or 'malformed', given the raw string and its `strict_amount`."""
    return (
        F.when(amount.isNotNull(), "ok")
        .when(text.rlike(r"\S"), "malformed")
        .otherwise("blank")
    )


def lenient_amount(text: Column) -> Column:
    """Parse the leading number as a price ('12 net' gives 12). Return 0 if it is missing or out of range."""
    return F.coalesce(
        _parse_amount(text, rf"\A\s*+({NUMBER_PATTERN})"), F.lit(0).cast(PRICE_TYPE)
    )


def starts_negative(text: Column) -> Column:
    """Check whether the leading number is negative before rounding: true for '-0.004', false for '-0.00'."""
    return text.isNotNull() & text.contains("-") & text.rlike(r"\A\s*+-0*+\.?0*+[1-9]")


def whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse the trimmed string as an integer of `data_type`. Return null on overflow or other input, such as '2.0'."""
    return F.when(
        text.rlike(rf"\A\s*+{INTEGER_PATTERN}\s*+\z"), text.try_cast(data_type)
    )


def usable_quantity(text: Column) -> Column:
    """Parse a positive quantity consisting of one to nine digits. Return null for anything else."""
    return F.when(text.rlike(r"\A(?!0++\z)[0-9]{1,9}+\z"), text.try_cast("int"))


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 if there are no values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def sum_integers(column: Column | str) -> Column:
    """Sum an integer column, returning 0 if there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def _parse_amount(text: Column, pattern: str) -> Column:
    """Parse a price. Nearly all look like 12.50 and take a single-cast fast path; the rest fall back to `pattern`."""
    number_text = F.regexp_extract(text, pattern, 1)
    return F.when(text.rlike(_SIMPLE_PRICE_PATTERN), text.try_cast(PRICE_TYPE)).when(
        number_text != "", _round_to_cents(number_text)
    )


def _round_to_cents(number_text: Column) -> Column:
    """Round a numeric string to cents, or return null if its magnitude is not below `PRICE_LIMIT`.

    The magnitude is checked as a double first, because casting '1e-999999999' to decimal would expand all
    its zeros. A value that rounds to exactly the limit was below it only if its first significant digit is 9.
    """
    magnitude = F.abs(number_text.try_cast("double"))
    rounded = number_text.try_cast(PRICE_TYPE)
    is_below_limit = (F.abs(rounded) < PRICE_LIMIT) | number_text.rlike(r"\A[^1-9]*+9")
    return F.when(magnitude < 0.001, F.lit(0).cast(PRICE_TYPE)).when(
        magnitude <= PRICE_LIMIT, F.when(is_below_limit, rounded)
    )
