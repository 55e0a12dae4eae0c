"""Predicates and sort keys for numeric columns."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, rint


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Supports Parquet predicate pushdown."""
    value_col = col(value) if isinstance(value, str) else value
    # Spark orders NaN above infinity, so the upper bound also excludes NaN.
    return (
        value_col.isNotNull() & (value_col > float("-inf")) & (value_col < float("inf"))
    )


def all_finite(columns: Sequence[str]) -> Column:
    return reduce(operator.and_, map(is_finite, columns))


def round_for_sorting(score: Column | str, decimals: int = 9) -> Column:
    """Return a sort key that treats scores as equal if they match when rounded to ``decimals`` places.

    Floating-point sums depend on summation order, so rounding error would otherwise break ties.
    """
    score_col = col(score) if isinstance(score, str) else score
    return rint(score_col * 10.0**decimals)
