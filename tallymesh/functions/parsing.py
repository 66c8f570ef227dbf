"""Parsers for the two text formats: ``u,v`` edge lines and single-integer item lines.

A valid number is an optional sign followed by ASCII digits, may be padded with spaces and tabs, and
must fit in 64 bits. Spark's cast is more lenient, so the format is validated with a regex first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import raise_error, substring_index, when

_NUMBER = r"[ \t]*+[+-]?[0-9]++[ \t]*+"
_ITEM_LINE = rf"\A{_NUMBER}\z"
_EDGE_LINE = rf"\A{_NUMBER},{_NUMBER}(?:,|\z)"
_BLANK_LINE = r"\A[ \t]*+\z"


def parse_item(line: Column) -> Column:
    """Parse the line as an integer, returning null if it is malformed."""
    return when(line.rlike(_ITEM_LINE), line.try_cast("long"))


def parse_edge(line: Column) -> tuple[Column, Column]:
    """Parse the first two comma-separated integers; at least one is null for a malformed line."""
    first = substring_index(line, ",", 1)
    second = substring_index(substring_index(line, ",", 2), ",", -1)
    return when(line.rlike(_EDGE_LINE), first.try_cast("long")), second.try_cast("long")


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces and tabs."""
    return line.rlike(_BLANK_LINE)


def assert_condition(condition: Column, message: Column) -> Column:
    """Build a filter that raises unless ``condition`` is true; unlike a column it is not pruned."""
    return when(condition, True).otherwise(raise_error(message))
