"""Regression queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ranksmith.jobs import regression as jobs
from ranksmith.operators.classification.wages import expected_log_wages
from ranksmith.operators.common.sampling import train_test_split, with_fold
from ranksmith.operators.regression import diagnostics
from ranksmith.operators.regression.datasets import compute_dataset_normal_equations
from ranksmith.operators.regression.huber import fit_huber
from ranksmith.operators.regression.least_squares import (
    build_design_rows,
    fit_groups,
    fit_ols,
    term_name_expr,
)
from ranksmith.plans.inputs import export_as_text_files
from ranksmith.runtime.scratch import new_scratch_path
from ranksmith.sources.model_store import save_linear_model
from ranksmith.sources.tables import PREDICTORS, RESPONSE, read_for_parsing, read_table


def xy_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load numeric CSV files into a typed table, quarantine bad lines and profile every field."""
    return jobs.ingest_xy(
        spark,
        export_as_text_files(spark, data_dir, "xy_lines"),
        new_scratch_path(spark, "xy-rows"),
    )


def normal_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix and moment vector for each dataset."""
    return compute_dataset_normal_equations(
        read_for_parsing(spark, data_dir, "xy_lines")
    )


def regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least-squares coefficients for each numeric CSV file, with any number of features."""
    return jobs.fit_files(spark, export_as_text_files(spark, data_dir, "xy_lines"))


def regression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS on all observations and return coefficients, standard errors and goodness-of-fit metrics."""
    return diagnostics.summarize_fit(
        read_table(spark, data_dir, "observations"), RESPONSE, PREDICTORS
    )


def regression_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate OLS model for each series of observations."""
    observations = read_table(spark, data_dir, "observations").filter(
        col("series_id").isNotNull()
    )
    coefficients = fit_groups(
        build_design_rows(observations, RESPONSE, PREDICTORS, ["series_id"]),
        ["series_id"],
    )
    return coefficients.select(
        "series_id",
        term_name_expr(PREDICTORS).alias("term"),
        "n",
        "singular",
        "coefficient",
    )


def regression_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an OLS model, then score every observation with the saved model and flag outliers."""
    observations = read_table(spark, data_dir, "observations")
    model_path = new_scratch_path(spark, "linear-model")
    save_linear_model(spark, fit_ols(observations, RESPONSE, PREDICTORS), model_path)
    return jobs.score_observations(
        observations, "obs_id", model_path, new_scratch_path(spark, "predictions")
    )


def regression_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and test error metrics for a 70/30 train/test split."""
    observations = train_test_split(
        read_table(spark, data_dir, "observations"), "obs_id"
    )
    return diagnostics.compute_holdout_errors(observations, RESPONSE, PREDICTORS)


def ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare OLS with ridge regression at several penalties using five-fold cross-validation."""
    observations = with_fold(read_table(spark, data_dir, "observations"), "obs_id")
    return diagnostics.cross_validate_ridge(observations, RESPONSE, PREDICTORS)


def robust_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression, which is robust to outliers in the response."""
    return fit_huber(read_table(spark, data_dir, "observations"), RESPONSE, PREDICTORS)


def collinearity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations and each feature's variance inflation factor (VIF)."""
    return diagnostics.compute_collinearity(
        read_table(spark, data_dir, "observations"), RESPONSE, PREDICTORS
    )


def wage_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected log wage for each combination of occupation and state."""
    return expected_log_wages(read_table(spark, data_dir, "applications"))
