"""Quarantine handling for invalid input rows.

Parsers do not drop rows. They add a ``problem`` column, which is null for valid rows, and the
job decides whether to continue or fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ranksmith.errors import MalformedInputError
from ranksmith.runtime.locations import HadoopPath
from ranksmith.runtime.scratch import checkpoint

# Subdirectory of a job's output that holds its rejected rows. Readers of the output skip it.
_QUARANTINE_DIR = "_quarantine"


def quarantine_invalid_rows(
    parsed_df: DataFrame,
    context_cols: Sequence[str],
    output: HadoopPath,
    strict: bool = False,
) -> DataFrame:
    """Write invalid rows to the quarantine directory under ``output`` and return the valid rows.

    Quarantined rows keep ``context_cols`` and ``problem``. In ``strict`` mode, an invalid row raises instead.
    """
    invalid_df = parsed_df.filter(col("problem").isNotNull()).select(
        *context_cols, "problem"
    )
    if strict:
        require_valid_rows(parsed_df, context_cols)
        invalid_df = invalid_df.limit(0)
    invalid_df.write.parquet(f"{output}/{_QUARANTINE_DIR}")
    return parsed_df.filter(col("problem").isNull()).drop("problem")


def require_valid_rows(parsed_df: DataFrame, context_cols: Sequence[str]) -> None:
    """Raise ``MalformedInputError`` if any row is invalid, reporting the ``context_cols`` of one such row."""
    invalid_row = (
        parsed_df.filter(col("problem").isNotNull())
        .select(*context_cols, "problem")
        .first()
    )
    if invalid_row is not None:
        raise MalformedInputError(
            f"unusable input in a strict run: {invalid_row.asDict()}"
        )


def quarantine_invalid_lines(
    parsed_df: DataFrame, output: HadoopPath, strict: bool = False
) -> DataFrame:
    """Apply :func:`quarantine_invalid_rows` to parsed ``(file_name, line, ...)`` rows.

    Intended for rows that are small without their raw text. They are checkpointed first, so the
    files are read and parsed only once.
    """
    checkpointed_df = checkpoint(
        parsed_df.withColumn("line", when(col("problem").isNotNull(), col("line")))
    )
    return quarantine_invalid_rows(
        checkpointed_df, ["file_name", "line"], output, strict
    ).drop("line")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows quarantined by the job that wrote ``output``."""
    return spark.read.parquet(f"{output}/{_QUARANTINE_DIR}/part-*")
