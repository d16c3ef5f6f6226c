"""String-to-number casts that behave the same with ANSI mode on or off."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A\s*+(?<sign>[+-]?)(?=[\d.])(?<whole>\d*+)(?:\.\d*+)?\s*+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"


def lenient_int(text: Column) -> Column:
    """Cast a decimal string to a 32-bit integer, truncating any fraction. Invalid input becomes null.

    ``try_cast`` alone returns null for values like ``12.0`` and ``517.7``, which source APIs send for IDs and lengths.
    """
    first_is_digit, last_is_digit = (
        (part >= "0") & (part < ":") for part in (text, F.substring(text, -1, 1))
    )
    # With a digit at both ends and no decimal point, a direct cast is equivalent to the regex. ":" sorts after "9".
    can_cast_directly = first_is_digit & last_is_digit & ~text.contains(".")
    integer_part = F.regexp_replace(text, _DECIMAL_PATTERN, "${sign}0${whole}")
    return (
        F.when(can_cast_directly, text)
        .when(text.rlike(_DECIMAL_PATTERN), integer_part)
        .try_cast("int")
    )


def lenient_float(text: Column) -> Column:
    """Cast a string to a 32-bit float, returning null if it is not numeric."""
    return text.try_cast("float")


def exact_long(text: Column) -> Column:
    """Cast an optionally signed integer string to a 64-bit integer. Other input, including decimals, becomes null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint")


def has_fraction(text: Column) -> Column:
    """Check whether a decimal string has a non-zero fractional part."""
    return text.rlike(r"\.0*+[1-9]")


def recode(value: Column, replacements: Mapping[int, int]) -> Column:
    """Map codes to their replacements, leaving unmapped values and nulls unchanged."""
    lookup = F.create_map(
        *(F.lit(code) for pair in replacements.items() for code in pair)
    )
    return F.coalesce(F.try_element_at(lookup, value), value)
