"""Regression jobs. Each headerless CSV file in the input directory is one dataset, with the response column first.

Invalid lines are written to ``_quarantine`` in the output directory, or fail the job in strict mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ranksmith.jobs.folders import folder_job
from ranksmith.operators.regression.datasets import (
    parse_numeric_rows,
    parse_xy_lines,
    profile_fields,
    get_most_common_widths,
)
from ranksmith.operators.regression.factors import factorize, solve_factors
from ranksmith.runtime.scratch import checkpoint, clears_checkpoints, new_scratch_path
from ranksmith.sources.formats import read_xy_csv
from ranksmith.sources.model_store import load_linear_model
from ranksmith.sources.output_folder import publish_table
from ranksmith.sources.quarantine import read_quarantine, quarantine_invalid_rows
from ranksmith.sources.text_files import read_lines


@clears_checkpoints
def ingest_xy(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Load numeric CSV files into a Parquet table ``(dataset, y, x)``, and profile each field."""
    with folder_job(spark, output) as staging_dir:
        valid_df = quarantine_invalid_rows(
            read_xy_csv(spark, source), ["dataset", "line"], staging_dir, strict
        )
        valid_df.drop("line").write.mode("append").parquet(str(staging_dir))
    return profile_fields(spark.read.parquet(output), read_quarantine(spark, output))


@clears_checkpoints
def fit_files(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Fit a least-squares model to each CSV file and report its coefficients, intercept first.

    A dataset without a unique solution is marked ``singular`` and has no coefficients. Without an
    output directory, the report and quarantined records are deleted when the Spark application exits.
    The files are scanned twice, once to fit and once to quarantine invalid lines, and are never copied.
    """
    output = output or new_scratch_path(spark, "coefficients")
    with folder_job(spark, output) as staging_dir:
        lines = read_lines(spark, source).toDF("dataset", "line")
        factors = checkpoint(factorize(parse_numeric_rows(lines), ["dataset", "width"]))
        widths = get_most_common_widths(factors)
        quarantine_invalid_rows(
            parse_xy_lines(lines, widths), ["dataset", "line"], staging_dir, strict
        )
        coefficients = solve_factors(
            factors.join(widths, ["dataset", "width"]), ["dataset"]
        )
        coefficients.write.mode("append").parquet(str(staging_dir))
    return spark.read.schema(coefficients.schema).parquet(output)


def score_observations(
    observations: DataFrame, key: str, model: str, output: str
) -> DataFrame:
    """Write ``(key, prediction, is_outlier)`` for every row, using the linear model saved at ``model``."""
    scored_df = load_linear_model(observations.sparkSession, model).score(observations)
    return publish_table(scored_df.select(key, "prediction", "is_outlier"), output)
