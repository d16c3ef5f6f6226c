"""Helpers for parsing route and area names and quoting column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures the terminals in a long route name such as "100(Harbour~Airport)".
ROUTE_TERMINALS_PATTERN = r".*\((\S+)~(\S+)\)"

# Any match can begin at the start of its line, so anchoring avoids retrying at every character of a long name.
_MULTILINE_TERMINALS_PATTERN = f"(?m)^{ROUTE_TERMINALS_PATTERN}"


def route_start(long_name: Column) -> Column:
    """Extract a route's origin terminal. Return '' if there is no match, or null if the name is null."""
    return F.regexp_extract(long_name, _MULTILINE_TERMINALS_PATTERN, 1)


def route_end(long_name: Column) -> Column:
    """Extract a route's destination terminal. Return '' if there is no match, or null if the name is null."""
    return F.regexp_extract(long_name, _MULTILINE_TERMINALS_PATTERN, 2)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Source field names may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def nth_word(text: Column, position: int) -> Column:
    """Split on Unicode whitespace and return the word at a 1-based position, or null if out of range."""
    return F.get(
        F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), 0), position - 1
    )
