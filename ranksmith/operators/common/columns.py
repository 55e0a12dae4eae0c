"""Projections that prevent the optimizer from duplicating expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often later steps reference them.

    Predicate pushdown moves a filter on a derived column below its projection, duplicating the
    expression. Such filters are not pushed past a generator, so a single-row generator adds the columns.
    """
    fields = struct(*(expr.alias(name) for name, expr in columns.items()))
    return frame.select("*", inline(array(fields)))
