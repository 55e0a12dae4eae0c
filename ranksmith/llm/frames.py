"""DataFrame helpers that preserve the caller's columns and avoid column name collisions."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct, xxhash64

from ranksmith.operators.common.joins import lookup_join
from ranksmith.runtime.scratch import MaterializedTable, measure

# Target minimum and maximum input size per task when reading a materialized table.
_MIN_TASK_BYTES = 1024 * 1024
_MAX_TASK_BYTES = 32 * 1024 * 1024


def document_key() -> Column:
    """Return the composite key ``doc``, which identifies and orders documents even with null or duplicate ids.

    Rows with the same id and text count as one document. Null ids sort first.
    """
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("content")).alias(
        "doc"
    )


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any with the same names. The struct is evaluated once."""
    struct_col = _temp_column_name()
    with_struct = df.withColumn(struct_col, explode(array(fields)))
    return _flatten_struct(with_struct, struct_col)


def pack_row(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack all columns into a ``row`` struct so they cannot collide with the ``extra_cols`` selected alongside it."""
    return df.select(struct("*").alias("row"), *extra_cols)


def unpack_row(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Undo :func:`pack_row` and add ``extra_cols``, replacing any columns with the same names."""
    struct_col = _temp_column_name()
    return _flatten_struct(
        df.select("row", struct(*extra_cols).alias(struct_col)).select(
            "row.*", struct_col
        ),
        struct_col,
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on :func:`document_key` against the ``doc`` column of ``excluded``."""
    return lookup_join(
        pack_row(docs, document_key()),
        store(excluded.select("doc")),
        "doc",
        "left_anti",
    ).select("row.*")


def store(
    frame: DataFrame, save: Callable[..., MaterializedTable] = measure, **totals: Column
) -> MaterializedTable:
    """Materialize and measure ``frame`` in the shared directory, then coalesce it according to its size."""
    table = save(frame, **totals)
    parallelism = min(
        frame.sparkSession.sparkContext.defaultParallelism,
        math.ceil(table.size / _MIN_TASK_BYTES),
    )
    return table.like(
        table.frame.coalesce(
            max(1, parallelism, math.ceil(table.size / _MAX_TASK_BYTES))
        )
    )


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
