"""String and array column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    when,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` into non-empty tokens on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions across calls to a higher-order function's lambda,
    so an array computed inside one would be recomputed for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(
        array().cast("array<int>")
    )


def total(
    values: Column, func: Callable[[Column], Column], data_type: str = "long"
) -> Column:
    """Sum ``func(x)`` over the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + func(x))
