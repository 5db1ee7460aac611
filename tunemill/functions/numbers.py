"""Numeric and boolean parsing, and arithmetic helpers shared by the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone is too permissive: it also accepts '1d', '0x1p3', 'NaN' and 'inf'.
DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
INTEGER_PATTERN = r"\A[+-]?\d++\z"

TRUE_STRINGS = ("true", "t", "yes", "1")
FALSE_STRINGS = ("false", "f", "no", "0")

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000


def parse_number(text: Column) -> Column:
    """Parse a finite double, returning null for any other input."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_counter(text: Column) -> Column:
    """Parse a formatted count such as ``1,234``, ignoring commas and Unicode minus signs."""
    return parse_number(F.translate(text, ",\N{MINUS SIGN}", ""))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a signed integer that fits ``data_type``, or return null. Whitespace is invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_boolean(text: Column) -> Column:
    """Parse common boolean strings case-insensitively, returning null if unrecognized."""
    normalized = F.lower(text)
    return F.when(normalized.isin(*TRUE_STRINGS), True).when(
        normalized.isin(*FALSE_STRINGS), False
    )


def true_unless_denied(text: Column) -> Column:
    """Return false only for ``false`` and ``0``; true is the safe default for content warnings."""
    return F.coalesce(~F.lower(F.trim(text)).isin("false", "0"), F.lit(True))


def whole_or_zero(number: Column) -> Column:
    """Truncate toward zero, returning 0 if the value is null or overflows a bigint."""
    in_range = (number >= -(2.0**63)) & (number < 2.0**63)
    return F.when(in_range, number.cast("bigint")).otherwise(0)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to double."""
    return F.call_function("div", dividend.cast("bigint"), F.lit(divisor))


def round_half_even(number: Column, decimals: int) -> Column:
    """Round the scaled binary value, as NumPy does. ``bround`` uses the decimal representation."""
    return F.rint(number * 10**decimals) / 10**decimals


def percent(count: Column, total: Column) -> Column:
    """Return ``100 * count / total``, exactly rounded half up to 2 decimals; null if total is 0."""
    return F.when(total > 0, integer_divide(count * 20_000 + total, total * 2) / 100)


def ms_to_hours(milliseconds: Column) -> Column:
    """Convert milliseconds to hours without rounding."""
    return milliseconds / MS_PER_HOUR


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.zeroifnull(F.sum(column))
