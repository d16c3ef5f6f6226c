"""Helpers for parsing JSON strictly and preserving numeric literals.

``from_json`` returns partial results for malformed documents, ignores anything after the first value, and
converts numbers through a double, so the ID ``300001932.0`` becomes ``3.00001932E8``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Captures everything up to the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'

# Unicode reserves this noncharacter for internal use.
_NUMBER_MARKER = "\ufdd0"


def parse_json_strict(
    text: Column, data_type: str, extract: Callable[[Column], Column]
) -> Column:
    """Parse exactly one JSON value of ``data_type`` and apply ``extract`` to it. Return null for any other input.

    The text is parsed once, no matter how often ``extract`` references the value.
    """
    # Trailing content either corrupts the wrapper document or stops the parser from reaching the final checksum.
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"items":['),
        text,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        wrapped,
        f"items array<{data_type}>, seal bigint, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(document: Column) -> Column:
        is_valid = (
            document["broken"].isNull()
            & (document["seal"] == checksum)
            & (F.size(document["items"]) == 1)
        )
        return F.when(is_valid, extract(F.get(document["items"], 0)))

    return F.get(F.transform(F.array(parsed), extract_if_valid), 0)


def quote_numbers(text: Column) -> Column:
    """Wrap every JSON number in quotes, preserving its original text."""
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def escape_numbers(text: Column) -> Column:
    """Convert every JSON number to a marker-prefixed string so that parsing preserves its original text."""
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def unescape_numbers(text: Column) -> Column:
    """Undo :func:`escape_numbers`."""
    return F.regexp_replace(text, f'"{_NUMBER_MARKER}([-+.eE0-9]++)"', "$1")


def unescape_value(value: Column) -> Column:
    """Strip the number marker, if present, from a value extracted from escaped JSON."""
    return F.ltrim(value, F.lit(_NUMBER_MARKER))
