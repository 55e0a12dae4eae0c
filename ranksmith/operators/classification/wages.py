"""Wage statistics computed from applications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    map_from_arrays,
    percentile_approx,
)

from ranksmith.functions.numbers import is_finite
from ranksmith.operators.regression.effects import fit_two_way_effects
from ranksmith.runtime.scratch import checkpoint
from ranksmith.runtime.session import sketch_aggregation_threshold

PERCENTILES = (10, 25, 50, 75, 90, 99)

_SKETCHES_PER_TASK = 4096


def wage_quantiles(
    applications: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Return approximate wage percentiles per occupation and overall as ``(is_total, soc, pct, n, wage)``.

    Uses mergeable quantile sketches. Each ``wage`` is an actual value from its group, with a rank
    error of at most ``n / accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    grouped = applications.filter(is_finite("wage")).fillna("", ["soc"]).rollup("soc")
    with sketch_aggregation_threshold(applications.sparkSession, _SKETCHES_PER_TASK):
        quantiles = checkpoint(
            grouped.agg(
                count("*").alias("n"),
                percentile_approx("wage", fractions, accuracy).alias("wages"),
            )
        )
    wage_by_percentile = map_from_arrays(lit(list(percentiles)), "wages")
    return quantiles.select(
        "soc", "n", explode(wage_by_percentile).alias("pct", "wage")
    ).select(
        col("soc").isNull().alias("is_total"),
        coalesce("soc", lit("")).alias("soc"),
        "pct",
        "n",
        "wage",
    )


def expected_log_wages(applications: DataFrame) -> DataFrame:
    """Fit occupation and state effects and return ``(soc, state, n, mean_log_wage, fitted_log_wage)``."""
    valid_df = applications.filter(is_finite("wage") & (col("wage") > 0)).fillna(
        "", ["soc", "state"]
    )
    fitted = fit_two_way_effects(
        valid_df.withColumn("log_wage", log("wage")),
        "log_wage",
        wide="soc",
        narrow="state",
    )
    return fitted.withColumnsRenamed(
        {"mean": "mean_log_wage", "fitted": "fitted_log_wage"}
    )
