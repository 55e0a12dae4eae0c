"""Save and load fitted models as Parquet tables."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ranksmith.operators.classification.bayes import NaiveBayesModel
from ranksmith.operators.common.small import create_small_dataframe
from ranksmith.operators.regression.least_squares import LinearModel
from ranksmith.runtime.scratch import measure
from ranksmith.sources.output_folder import publish_table

_LINEAR_SCHEMA = (
    "response string, features array<string>, coefficients array<double>, rmse double"
)
_BAYES_SCHEMA = (
    "feature string, category string, likelihood_0 double, likelihood_1 double, "
    "prior_0 double, prior_1 double, tie_label int"
)
_BAYES_CONSTANT_COLUMNS = ("prior_0", "prior_1", "tie_label")


def save_linear_model(
    spark: SparkSession, model: LinearModel, path: str, replace: bool = False
) -> None:
    row = (model.response, list(model.features), list(model.coefficients), model.rmse)
    publish_table(create_small_dataframe(spark, [row], _LINEAR_SCHEMA), path, replace)


def load_linear_model(spark: SparkSession, path: str) -> LinearModel:
    row = spark.read.schema(_LINEAR_SCHEMA).parquet(path).first()
    return LinearModel(
        row.response, tuple(row.features), tuple(row.coefficients), row.rmse
    )


def save_bayes_model(model: NaiveBayesModel, path: str, replace: bool = False) -> None:
    """Write one row per category, so a single table holds both the model parameters and the category dictionary."""
    constants = dict(
        zip(
            _BAYES_CONSTANT_COLUMNS,
            map(lit, (*model.priors, model.tie_label)),
            strict=True,
        )
    )
    publish_table(model.likelihoods.frame.withColumns(constants), path, replace)


def load_bayes_model(spark: SparkSession, path: str) -> NaiveBayesModel:
    table = measure(
        spark.read.schema(_BAYES_SCHEMA).parquet(path),
        **{name: F.max(name) for name in _BAYES_CONSTANT_COLUMNS},
    )
    prior_0, prior_1, tie_label = (
        table.totals[name] for name in _BAYES_CONSTANT_COLUMNS
    )
    return NaiveBayesModel(
        table.view(lambda df: df.drop(*_BAYES_CONSTANT_COLUMNS)),
        (prior_0, prior_1),
        tie_label,
    )
