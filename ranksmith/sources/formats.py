"""Readers for the three record formats.

Invalid lines are retained and flagged in the ``problem`` column. See :mod:`ranksmith.sources.quarantine`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ranksmith.operators.classification.records import (
    FIELD_POSITIONS,
    parse_application_lines,
)
from ranksmith.operators.graph.pages import parse_lines
from ranksmith.operators.regression.datasets import parse_xy_lines
from ranksmith.sources.text_files import read_lines


def read_page_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read wiki dump files with one page per line as ``(file_name, line, title, body, problem)``."""
    return parse_lines(read_lines(spark, path))


def read_xy_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless numeric CSV files as ``(dataset, y, x, line, problem)``, with one dataset per file."""
    return parse_xy_lines(read_lines(spark, path).toDF("dataset", "line"))


def read_applications(
    spark: SparkSession, path: str, positions: Mapping[str, int] = FIELD_POSITIONS
) -> DataFrame:
    """Read CSV exports of applications as ``(file_name, line, status, soc, wage, state, problem)``."""
    return parse_application_lines(read_lines(spark, path), positions)
