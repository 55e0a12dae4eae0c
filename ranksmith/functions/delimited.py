"""Strict parsing of comma-separated lines.

Spark's CSV reader tolerates malformed quoting and its casts accept ``NaN`` or ``1d``. These
expressions return null instead, so that the caller can quarantine the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

_NUMBER_PATTERN = (
    r"[ \t\r]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t\r]*+"
)
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def has_content(line: Column) -> Column:
    """Return false if the line is null or contains only spaces, tabs and carriage returns."""
    return line.isNotNull() & line.rlike(r"[^ \t\r]")


def parse_decimal(field: Column) -> Column:
    """Parse an optionally padded decimal number, or return null if invalid. Overflow yields an infinity."""
    return when(field.rlike(rf"\A{_NUMBER_PATTERN}\z"), field.try_cast("double"))


def parse_numeric_fields(line: Column) -> Column:
    """Parse a line of two or more decimal numbers into an array, or return null for any other line."""
    return when(
        line.rlike(rf"\A{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN})++\z"),
        split(line, ",").try_cast("array<double>"),
    )


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"({_FIELD_PATTERN}),"), 1)
    return when(line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a field returned by :func:`split_raw_fields` and unescape doubled quotes."""
    inner_text = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)
