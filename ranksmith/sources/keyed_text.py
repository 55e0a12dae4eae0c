"""Writer for sorted ``key<TAB>value`` text, the export format of the batch jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, lit

from ranksmith.functions.text import LIST_SEPARATOR


def write_keyed_text(
    df: DataFrame,
    path: str,
    key_cols: Sequence[str],
    value_col: str,
    order: Sequence[Column | str] | None = None,
) -> None:
    """Write one line per row: ``key_cols`` joined by ``#####``, a tab and ``value_col``.

    When part files are read in name order, rows are globally sorted by ``order`` (default: ``key_cols``).
    Fields are not quoted, so this format is for export only and cannot always be parsed back.
    """
    key = concat_ws(LIST_SEPARATOR, *(col(name).cast("string") for name in key_cols))
    line = concat(key, lit("\t"), col(value_col).cast("string"))
    df.orderBy(*(order or key_cols)).select(line).write.mode("append").text(path)
