"""Parse dump lines, one page per line, into titles and bodies."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    when,
)

from ranksmith.functions.wiki import is_blank, extract_body, extract_title, trim_padding
from ranksmith.operators.common.columns import with_columns_evaluated_once


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add ``title``, ``body`` and ``problem`` columns parsed from ``line``.

    For a malformed line, ``problem`` names the first missing element, and ``title`` and ``body`` are null.
    """
    return _extract_page_fields(lines.filter(~is_blank(col("line"))))


def extract_pages(
    lines: DataFrame, on_malformed: Literal["drop", "error"] = "drop"
) -> DataFrame:
    """Return the well-formed lines, replacing ``line`` with ``title`` and ``body``.

    Malformed non-blank lines are dropped or, with ``on_malformed="error"``, fail the job that reads them.
    """
    if on_malformed == "drop":
        return (
            _extract_page_fields(lines)
            .filter(col("title").isNotNull())
            .drop("line", "problem")
        )
    if on_malformed != "error":
        raise ValueError(f"unknown way to treat malformed lines: {on_malformed!r}")
    error_message = format_string("a dump line lacks its %s: %s", "problem", "line")
    validated = parse_lines(lines).filter(
        assert_true(col("problem").isNull(), error_message).isNull()
    )
    return validated.drop("line", "problem")


def count_pages(pages: DataFrame) -> DataFrame:
    """Return the number of page lines as ``(n_pages)``, including duplicate titles."""
    return pages.agg(count("*").alias("n_pages"))


def audit_dump(lines: DataFrame) -> DataFrame:
    """Count blank, malformed and page lines and distinct titles, per ``file_name`` and for the whole dump."""
    count_columns = ("n_blank", "n_malformed", "n_pages")
    is_blank_line = is_blank(col("line"))
    per_title = (
        _extract_page_fields(lines)
        .groupBy("file_name", "title")
        .agg(
            count_if(is_blank_line).alias("n_blank"),
            count_if(col("title").isNull() & ~is_blank_line).alias("n_malformed"),
            count("title").alias("n_pages"),
        )
    )
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns]
    per_file = per_title.groupBy("file_name").agg(
        *sums, count("title").alias("n_titles")
    )
    totals = per_title.agg(
        lit("").alias("file_name"), *sums, count_distinct("title").alias("n_titles")
    )
    return per_file.select(lit(False).alias("is_total"), "*").unionByName(
        totals.withColumn("is_total", lit(True))
    )


def _extract_page_fields(lines: DataFrame) -> DataFrame:
    line = col("line")
    extracted = with_columns_evaluated_once(
        lines, _title=extract_title(line), _body=extract_body(line)
    )
    missing_element = when(col("_title") == "", "title").when(
        col("_body") == "", "text"
    )
    return extracted.select(
        *lines.columns,
        when(missing_element.isNull(), trim_padding(col("_title"))).alias("title"),
        when(missing_element.isNull(), col("_body")).alias("body"),
        missing_element.alias("problem"),
    )
