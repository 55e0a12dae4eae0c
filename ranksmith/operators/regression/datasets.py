"""Parse headerless numeric CSV lines, ``y,x1,...,xp``, inferring the width (field count) from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    posexplode,
    size,
    when,
)

from ranksmith.functions.delimited import has_content, parse_numeric_fields
from ranksmith.functions.numbers import is_finite
from ranksmith.operators.common.columns import with_columns_evaluated_once
from ranksmith.operators.common.joins import lookup_join
from ranksmith.operators.common.ordering import first_per_group
from ranksmith.operators.regression.gram import compute_normal_equations
from ranksmith.runtime.scratch import checkpoint


def parse_numeric_rows(lines: DataFrame) -> DataFrame:
    """Parse ``(dataset, line)`` into ``(dataset, width, y, x)``, keeping lines of finite numbers of any width.

    A job can aggregate these by dataset and width in one pass, then choose the width from the small result.
    """
    valid_rows = _add_parsed_fields(lines).filter(col("width").isNotNull())
    return valid_rows.select(
        "dataset",
        "width",
        col("fields")[0].alias("y"),
        F.slice("fields", 2, "width").alias("x"),
    )


def get_most_common_widths(width_counts: DataFrame) -> DataFrame:
    """Return the ``(dataset, width)`` with the highest row count ``n`` per dataset. Ties go to the smaller width."""
    return first_per_group(
        width_counts.select("dataset", "width", "n"), ["dataset"], [desc("n"), "width"]
    ).drop("n")


def parse_xy_lines(lines: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Parse the non-blank lines of ``(dataset, line)`` into ``(dataset, y, x, line, problem)``.

    ``problem`` is ``'number'`` if the line does not consist of two or more finite numbers, and ``'width'``
    if its field count is not the most common in its dataset (the smaller on ties). Valid lines have
    the response ``y`` and the feature array ``x``; rejected lines keep their raw text in ``line``.

    Lines are not materialized. Unless ``widths`` from :func:`get_most_common_widths` is given,
    inferring it takes an extra pass.
    """
    if widths is None:
        widths = get_most_common_widths(
            parse_numeric_rows(lines)
            .groupBy("dataset", "width")
            .agg(count("*").alias("n"))
        )
    fields = col("fields")
    rejection_reason = when(col("width").isNull(), "number").when(
        col("width") != col("usual"), "width"
    )
    return lookup_join(
        _add_parsed_fields(lines), widths.toDF("dataset", "usual"), "dataset", "left"
    ).select(
        "dataset",
        when(rejection_reason.isNull(), fields[0]).alias("y"),
        when(rejection_reason.isNull(), F.slice(fields, 2, col("width"))).alias("x"),
        when(rejection_reason.isNotNull(), col("line")).alias("line"),
        rejection_reason.alias("problem"),
    )


def compute_dataset_normal_equations(lines: DataFrame) -> DataFrame:
    """Compute the normal equations of each dataset's accepted lines in one pass."""
    equations = checkpoint(
        compute_normal_equations(parse_numeric_rows(lines), ["dataset", "width"])
    )
    width_counts = equations.filter(
        (col("i") == 0) & (col("j") == 0)
    ).withColumnRenamed("gram", "n")
    return equations.join(
        get_most_common_widths(width_counts), ["dataset", "width"]
    ).drop("width")


def profile_fields(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return line counts and the min, max and mean of each field ``i`` per dataset. Field 0 is the response."""
    fields = accepted.select(
        "dataset", posexplode(concat(array("y"), "x")).alias("i", "value")
    )
    profile = fields.groupBy("dataset", "i").agg(
        count("*").alias("n_accepted"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
    )
    n_rejected = coalesce("count", lit(0)).alias("n_rejected")
    return profile.join(rejected.groupBy("dataset").count(), "dataset", "left").select(
        "dataset", "i", "n_accepted", n_rejected, "min_value", "max_value", "mean_value"
    )


def _add_parsed_fields(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add ``fields`` and their count ``width``, which is null unless all are finite."""
    parsed = with_columns_evaluated_once(
        lines.filter(has_content(col("line"))), fields=parse_numeric_fields(col("line"))
    )
    all_fields_finite = is_finite(array_min("fields")) & is_finite(array_max("fields"))
    return parsed.withColumn("width", when(all_fields_finite, size("fields")))
