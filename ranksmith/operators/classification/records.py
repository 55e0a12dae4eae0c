"""Parse applications from the lines of CSV exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, get, lit, when

from ranksmith.functions.delimited import (
    parse_decimal,
    has_content,
    split_raw_fields,
    unquote,
)
from ranksmith.functions.numbers import is_finite
from ranksmith.operators.common.columns import with_columns_evaluated_once

# Export format: the header line prefix and the zero-based positions of the fields to extract.
HEADER_PREFIX = "CASE_STATUS"
FIELD_POSITIONS = {"status": 0, "soc": 2, "wage": 5, "state": 8}


def parse_application_lines(
    lines: DataFrame, positions: Mapping[str, int] = FIELD_POSITIONS
) -> DataFrame:
    """Add ``status``, ``soc``, ``wage``, ``state`` and ``problem`` to each ``line``, dropping blank and header lines.

    ``problem`` is ``'fields'`` for malformed quoting or too few fields, and ``'wage'`` for a wage that
    is not a finite decimal number. All four parsed values are null for such lines.
    """
    line = col("line")
    is_record = has_content(line) & ~line.startswith(HEADER_PREFIX)
    records = with_columns_evaluated_once(
        lines.filter(is_record), _fields=split_raw_fields(line)
    )
    values = {
        name: unquote(get("_fields", position)) for name, position in positions.items()
    }
    parsed = with_columns_evaluated_once(
        records, **{**values, "wage": parse_decimal(values["wage"])}
    )
    is_complete = coalesce(array_size("_fields") > max(positions.values()), lit(False))
    problem = when(~is_complete, "fields").when(~is_finite("wage"), "wage")
    return parsed.select(
        *lines.columns,
        *(when(problem.isNull(), col(name)).alias(name) for name in positions),
        problem.alias("problem"),
    )
