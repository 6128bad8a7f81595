"""Strict parsers for raw strings. Unparseable values become null and never raise.

Spark's built-in casts are too lenient (``NaN``, ``2024-1-5``, non-ASCII digits) and, in ANSI
mode, raise on invalid input. Each parser validates the format first and then uses ``try_cast``,
so results do not depend on session settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
)

from tillhouse.functions.text import empty_to_null, is_full_match, trim_ascii

_MANTISSA_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
INTEGER_PATTERN = r"[+-]?+\d++"
NUMBER_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE]{INTEGER_PATTERN})?+"
# A decimal cast takes time proportional to the exponent, so exponents are limited to four digits.
# Anything longer either overflows or underflows to zero.
_CASTABLE_PATTERN = rf"[0-9.]++|\s*+{_MANTISSA_PATTERN}(?:[eE][+-]?+0*\d{{1,4}})?+\s*+"
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"\s*+(?=[+-]?+[0.]++[eE]|[^eE]++[eE]-0*+\d{{5}}){NUMBER_PATTERN}\s*+"
)
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

_TRUE_VALUES = ("true", "t", "yes", "y", "1")
_FALSE_VALUES = ("false", "f", "no", "n", "0")

# Fits any 32-bit int and uses the remaining precision for fractional digits.
_UNROUNDED_INT = DecimalType(38, 28)
# Matches each mantissa digit after the first twelve significant ones; group 1 is its prefix.
_EXCESS_DIGIT_PATTERN = r"(\A[^1-9eE]*+(?:\d\.?+){12}|\G(?!\A)\.?+)\d"


def parse_decimal(text: Column, dtype: DecimalType) -> Column:
    """Parse a number such as ``3.49``, ``.5`` or ``1.25E+01``, rounding ties away from zero."""
    value = F.when(is_full_match(text, _CASTABLE_PATTERN), text.try_cast(dtype))
    return F.coalesce(
        value,
        F.when(is_full_match(text, _ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(dtype)),
    )


def parse_int(text: Column) -> Column:
    """Parse a number and truncate it toward zero, so ``450.7`` becomes 450."""
    # Excess digits cannot affect an int; zero them so that the decimal cast cannot round up.
    zeroed_text = F.regexp_replace(text, _EXCESS_DIGIT_PATTERN, r"$1\0")
    truncated = parse_decimal(zeroed_text, _UNROUNDED_INT).cast("long").try_cast("int")
    return F.when(is_full_match(text, "[0-9]++"), text.try_cast("int")).otherwise(
        truncated
    )


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return F.when(is_full_match(text, _ISO_DATE_PATTERN), text.try_cast("date"))


def parse_flag(text: Column) -> Column:
    """Parse true/t/yes/y/1 or false/f/no/n/0 as a boolean, ignoring case."""
    token = F.lower(trim_ascii(text))
    return F.when(token.isin(*_TRUE_VALUES), True).when(
        token.isin(*_FALSE_VALUES), False
    )


def parse(text: Column, target_type: DataType) -> Column:
    """Parse text as the target type. Strings are unchanged, except that empty ones become null."""
    match target_type:
        case StringType():
            return empty_to_null(text)
        case DecimalType():
            return parse_decimal(text, target_type)
        case IntegerType():
            return parse_int(text)
        case DateType():
            return parse_date(text)
        case BooleanType():
            return parse_flag(text)
    raise TypeError(f"no parser for {target_type.simpleString()}")


def is_unparseable(text: Column, target_type: DataType) -> Column:
    """Check whether a value is non-empty but parses to null."""
    return empty_to_null(text).isNotNull() & parse(text, target_type).isNull()
