"""Streaming jobs for model training and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date, trunc, try_divide

from ranksmith.functions.numbers import is_finite
from ranksmith.jobs.merges import CaseTable
from ranksmith.operators.classification.bayes import (
    NaiveBayesModel,
    get_class_sizes,
    fit_presence_nb,
    split_amount_by_label,
    unpivot_by_label,
    presence_likelihood,
    store_counts,
)
from ranksmith.operators.classification.features import (
    LABELS,
    sum_by_category,
    to_cases,
)
from ranksmith.operators.regression.factors import (
    merge_factors,
    compute_partial_factors,
    solve_factors,
)
from ranksmith.operators.regression.least_squares import (
    build_design_rows,
    term_name_expr,
)
from ranksmith.sources.model_store import load_bayes_model
from ranksmith.sources.patched import CounterTable
from ranksmith.sources.versioned import VersionedTable
from ranksmith.streaming.job import StreamJob

# A running job retains this many model versions, so a version is not deleted while a slow reader is using it.
_RETAINED_MODEL_VERSIONS = 20


class MonthlyRegression(StreamJob):
    """Maintain a least-squares fit per calendar month of ``observed_at``.

    The stored state is one small triangular factor per month. Each batch is merged into it, so no
    row is ever read twice.
    """

    _KEYS = ("month_start",)

    def __init__(
        self, spark: SparkSession, store: str, response: str, features: Sequence[str]
    ):
        super().__init__(spark, store)
        self._response = response
        self._features = features
        self._factors = VersionedTable(
            spark, f"{store}/factors", _RETAINED_MODEL_VERSIONS
        )
        self._coefficients = VersionedTable(
            spark, f"{store}/coefficients", _RETAINED_MODEL_VERSIONS
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        month_start = trunc(to_date("observed_at"), "month")
        observations_df = batch_df.filter(col("observed_at").isNotNull()).withColumn(
            "month_start", month_start
        )
        factors_df = compute_partial_factors(
            build_design_rows(
                observations_df, self._response, self._features, self._KEYS
            ),
            self._KEYS,
        )
        if self._factors.versions(before=version):
            factors_df = factors_df.unionByName(self._factors.read(before=version))
        self._factors.commit(merge_factors(factors_df, self._KEYS), version)
        fits_df = solve_factors(self._factors.read(before=version + 1), self._KEYS)
        self._coefficients.commit(
            fits_df.select(
                *self._KEYS,
                term_name_expr(self._features).alias("term"),
                "n",
                "coefficient",
            ),
            version,
        )

    def read(self) -> DataFrame:
        """Return ``(month_start, term, n, coefficient)``; coefficients are null if a month's system is singular."""
        return self._coefficients.read()


class BayesTrainer(StreamJob):
    """Incrementally train presence Naive Bayes on a case table maintained from a stream of updates.

    The model consists only of counts, so an updated case is retracted by subtracting the counts of its old values.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self._register = CaseTable(spark, f"{store}/register")
        self._counts = VersionedTable(
            spark, f"{store}/counts", _RETAINED_MODEL_VERSIONS
        )

    def create(self, applications_df: DataFrame) -> None:
        """Initialize the store from existing applications. No-op if it is already initialized."""
        self._register.create(
            applications_df.select("case_id", *CaseTable.updated_columns)
        )
        self._counts.commit(
            sum_by_category(to_cases(applications_df), **split_amount_by_label(lit(1))),
            0,
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self._register.merge(batch_df, version)
        deltas_df = sum_by_category(
            to_cases(self._register.difference(version)),
            **split_amount_by_label(col("sign")),
        )
        counts_df = (
            deltas_df.unionByName(self._counts.read(before=version))
            .groupBy("feature", "category")
            .agg(F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1"))
        )
        self._counts.commit(
            counts_df.filter(
                (col("feature") == "bucket") | (col("n_0") + col("n_1") > 0)
            ),
            version,
        )

    def model(self) -> NaiveBayesModel:
        """Return a model fitted to the current counts."""
        return fit_presence_nb(store_counts(self._counts.read()))

    def read(self) -> DataFrame:
        """Return ``(label, feature, category, n, prior, likelihood)``, even if a label has no cases."""
        counts = store_counts(self._counts.read())
        class_sizes = get_class_sizes(counts)
        stats_by_label = [
            {
                "n": col(f"n_{label}"),
                "prior": try_divide(lit(class_sizes[label]), lit(sum(class_sizes))),
                "likelihood": presence_likelihood(
                    col(f"n_{label}"), class_sizes[label]
                ),
            }
            for label in LABELS
        ]
        return unpivot_by_label(counts.frame, stats_by_label)


class ApplicationScoring(StreamJob):
    """Score a stream of case updates with the model saved at ``model`` and track daily accuracy."""

    event_id = "update_id"

    def __init__(self, spark: SparkSession, store: str, model: str):
        super().__init__(spark, store)
        self._model = load_bayes_model(spark, model)
        self.predictions = VersionedTable(spark, f"{store}/predictions")
        self.quarantine = VersionedTable(spark, f"{store}/quarantine")
        self._days = CounterTable(spark, f"{store}/days", ["changed_on"])

    def apply(self, batch_df: DataFrame, version: int) -> None:
        updates_df = batch_df.withColumn("changed_on", to_date("changed_at"))
        rejected_df = updates_df.filter(~is_finite("wage"))
        scored_df = self._model.predict(to_cases(updates_df)).select(
            "update_id",
            "case_id",
            "changed_on",
            "label",
            "n_unknown",
            "probability",
            "prediction",
        )
        self.quarantine.commit(rejected_df, version)
        self.predictions.commit(scored_df, version)
        predictions_df = self.predictions.read(before=version + 1)
        outcomes_df = predictions_df.unionByName(
            rejected_df.select("changed_on"), allowMissingColumns=True
        )
        daily_counts_df = outcomes_df.groupBy("changed_on").agg(
            count_if(col("prediction").isNull()).alias("n_rejected"),
            count("prediction").alias("n_scored"),
            count_if(col("n_unknown") > 0).alias("n_unseen"),
            count_if(col("prediction") == col("label")).alias("correct"),
        )
        self._days.commit(daily_counts_df, version)

    def read(self) -> DataFrame:
        """Return ``(changed_on, n_rejected, n_scored, n_unseen, correct, accuracy)``."""
        return self._days.read().withColumn(
            "accuracy", try_divide("correct", "n_scored")
        )
