"""Two Naive Bayes variants fitted from the same counts.

Given ``n`` training cases, ``c`` of them in a class, ``k`` of those in a category, ``V``
categories across all ``F`` features, and smoothing parameter ``a``:

===========  ===================  ============================
variant      prior                likelihood
===========  ===================  ============================
presence     c / n                (k + a) / (c + 2a)
multinomial  (c + a) / (n + 2a)   (k + a) / (F * c + V * a)
===========  ===================  ============================

Both variants score only the categories present in a case. Likelihoods are kept in a table, so
features can have arbitrarily high cardinality.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    posexplode,
    struct,
    when,
)

from ranksmith.errors import SingleClassError
from ranksmith.operators.classification.features import (
    FEATURES,
    LABELS,
    count_cells,
    look_up_categories,
    sum_by_category,
)
from ranksmith.runtime.scratch import MaterializedTable, measure

# Log scores within this tolerance count as a tie, to absorb floating-point error from summing logarithms.
TIE_MARGIN = 1e-9


def class_priors(train: DataFrame) -> DataFrame:
    """Return ``(label, n, prior)`` for each label in the training data, without smoothing."""
    counts = measure(
        train.groupBy("label").agg(count("*").alias("n")), total=F.sum("n")
    )
    return counts.frame.withColumn("prior", col("n") / (counts.totals["total"] or 1))


def split_amount_by_label(amount: Column) -> dict[str, Column]:
    """Split ``amount`` by ``label`` into the columns ``n_0`` and ``n_1``."""
    return {f"n_{label}": when(col("label") == label, amount) for label in LABELS}


def count_training_cases(cases: DataFrame) -> MaterializedTable:
    """Compute the per-category label counts used to fit both variants, over all of ``cases``."""
    return store_counts(
        sum_by_category(count_cells(cases), **split_amount_by_label(col("n")))
    )


def count_training_cells(cells: DataFrame) -> MaterializedTable:
    """Compute per-category label counts where ``side`` is ``'train'``, with zeros for categories seen only elsewhere."""
    return store_counts(
        sum_by_category(
            cells, **split_amount_by_label(when(col("side") == "train", col("n")))
        )
    )


def store_counts(counts: DataFrame) -> MaterializedTable:
    """Materialise ``(feature, category, n_0, n_1)`` and record the number of cases per label."""
    is_bucket = col("feature") == "bucket"
    return measure(
        counts,
        **{f"n_{label}": F.sum(when(is_bucket, col(f"n_{label}"))) for label in LABELS},
    )


def get_class_sizes(counts: MaterializedTable) -> tuple[int, int]:
    return counts.totals["n_0"], counts.totals["n_1"]


def require_both_labels(class_sizes: tuple[int, int]) -> None:
    if not all(class_sizes):
        raise SingleClassError(
            f"training needs both labels, but has {class_sizes[0]} cases of 0 and {class_sizes[1]} of 1"
        )


def feature_class_counts(counts: MaterializedTable) -> DataFrame:
    """Return ``(label, feature, category, n)`` for both labels and every category, including zero counts."""
    return unpivot_by_label(
        counts.frame, [{"n": col(f"n_{label}")} for label in LABELS]
    )


def unpivot_by_label(
    categories: DataFrame, values: list[dict[str, Column]]
) -> DataFrame:
    """Unpivot each row of ``categories`` into one row per label: ``(label, feature, category, *values[label])``."""
    entries = [
        struct(*(value.alias(name) for name, value in values[label].items()))
        for label in LABELS
    ]
    exploded = categories.select(
        "feature", "category", posexplode(array(*entries)).alias("label", "entry")
    )
    return exploded.select("label", "feature", "category", "entry.*")


def presence_likelihood(
    category_count: Column, class_size: Column | int, alpha: Column | float = 1.0
) -> Column:
    return (category_count + alpha) / (class_size + 2 * alpha)


def predict_label(margin: Column, tie_label: int) -> Column:
    """Return the predicted label, where ``margin`` is the log score of label 1 minus that of label 0."""
    return when(F.abs(margin) <= TIE_MARGIN, tie_label).when(margin > 0, 1).otherwise(0)


@dataclass(frozen=True)
class NaiveBayesModel:
    likelihoods: MaterializedTable
    """``(feature, category, likelihood_0, likelihood_1)``. Its keys form the model's category dictionary."""

    priors: tuple[float, float]
    tie_label: int

    def table(self) -> DataFrame:
        """Return the model parameters as ``(label, feature, category, prior, likelihood)``."""
        return unpivot_by_label(
            self.likelihoods.frame,
            [
                {
                    "prior": lit(self.priors[label]),
                    "likelihood": col(f"likelihood_{label}"),
                }
                for label in LABELS
            ],
        )

    def predict(self, cases: DataFrame) -> DataFrame:
        """Add ``log_score_0``, ``log_score_1``, ``probability`` of label 1, ``prediction`` and ``n_unknown``.

        Categories missing from the dictionary are skipped and counted in ``n_unknown``.
        """

        def log_score(label: int) -> Column:
            log_likelihoods = (
                coalesce(log(f"{name}_likelihood_{label}"), lit(0.0))
                for name in FEATURES
            )
            return sum(log_likelihoods, lit(math.log(self.priors[label]))).alias(
                f"log_score_{label}"
            )

        n_unknown = sum(
            (col(f"{name}_likelihood_0").isNull().cast("int") for name in FEATURES),
            lit(0),
        )
        margin = col("log_score_1") - col("log_score_0")
        return (
            look_up_categories(
                cases, self.likelihoods, [f"likelihood_{label}" for label in LABELS]
            )
            .select(
                *cases.columns, n_unknown.alias("n_unknown"), *map(log_score, LABELS)
            )
            .withColumns(
                {
                    "probability": 1 / (1 + exp(-margin)),
                    "prediction": predict_label(margin, self.tie_label),
                }
            )
        )


def fit_presence_nb(counts: MaterializedTable, alpha: float = 1.0) -> NaiveBayesModel:
    """Fit the presence variant. Ties resolve to label 1. For an m-estimate, use ``alpha = m / 2``."""
    class_sizes = get_class_sizes(counts)
    require_both_labels(class_sizes)
    likelihoods = [
        presence_likelihood(col(f"n_{label}"), class_sizes[label], alpha)
        for label in LABELS
    ]
    return _model(
        counts,
        [size / sum(class_sizes) for size in class_sizes],
        likelihoods,
        tie_label=1,
    )


def fit_multinomial_nb(
    counts: MaterializedTable, smoothing: float = 1.0
) -> NaiveBayesModel:
    """Fit the multinomial variant, equivalent to MLlib's on one-hot vectors. Ties resolve to label 0."""
    class_sizes = get_class_sizes(counts)
    require_both_labels(class_sizes)
    priors = [
        (size + smoothing) / (sum(class_sizes) + len(LABELS) * smoothing)
        for size in class_sizes
    ]
    likelihoods = [
        (col(f"n_{label}") + smoothing)
        / (len(FEATURES) * class_sizes[label] + counts.rows * smoothing)
        for label in LABELS
    ]
    return _model(counts, priors, likelihoods, tie_label=0)


def _model(
    counts: MaterializedTable,
    priors: list[float],
    likelihoods: list[Column],
    tie_label: int,
) -> NaiveBayesModel:
    columns = [likelihoods[label].alias(f"likelihood_{label}") for label in LABELS]
    table = counts.view(lambda df: df.select("feature", "category", *columns))
    return NaiveBayesModel(table, (priors[0], priors[1]), tie_label)
