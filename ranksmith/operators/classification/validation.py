"""Cross-validate and backtest presence Naive Bayes in a single pass over the cases.

The model consists only of counts, which are additive. Cases are therefore counted once per period (or
fold), and the model evaluated on a period is built by summing the counts of its training periods.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, least, lit, log, when

from ranksmith.operators.classification.bayes import (
    split_amount_by_label,
    presence_likelihood,
    predict_label,
)
from ranksmith.operators.classification.evaluation import accuracy_columns, count_cases
from ranksmith.operators.classification.features import (
    FEATURES,
    LABELS,
    count_cells,
    look_up_categories,
    sum_by_category,
)
from ranksmith.operators.common.joins import lookup_join
from ranksmith.runtime.scratch import checkpoint, measure

# 1.5 is the m-estimate with m = 3.
ALPHAS = (0.5, 1.0, 1.5, 5.0, 20.0)

# Synthetic feature shared by every case, so its counts equal the class sizes.
_ALL = "all"


def cross_validate_smoothing(
    cases: DataFrame, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Return ``(alpha, fold, n_test, correct, accuracy)``, testing each ``fold`` on a model trained on the others."""
    cells = _with_training_counts(
        cases,
        "fold",
        lambda count_col, window: F.sum(count_col).over(window) - col(count_col),
    )
    alpha = col("alpha")
    return (
        cells.withColumn("alpha", explode(lit([float(value) for value in alphas])))
        .withColumn(
            "prediction",
            _predict_from_counts(alpha, {name: lit(True) for name in FEATURES}),
        )
        .groupBy("alpha", "fold")
        .agg(*accuracy_columns())
    )


def backtest(cases: DataFrame, period_col: str) -> DataFrame:
    """Return ``(period_col, n_train, n_test, n_unseen, correct, accuracy)`` from an expanding-window backtest.

    Each period is tested on a model trained on all earlier periods. An occupation or state not seen in
    those periods is skipped during scoring. Cases with a null period are excluded.
    """

    def sum_earlier_periods(count_col: str, window: WindowSpec) -> Column:
        return F.sum(count_col).over(window.orderBy(period_col)) - col(count_col)

    is_known = {name: col(f"{name}_n_0") + col(f"{name}_n_1") > 0 for name in FEATURES}
    is_known["bucket"] = lit(True)
    n_test, correct, accuracy = accuracy_columns()
    return (
        _with_training_counts(
            cases.filter(col(period_col).isNotNull()), period_col, sum_earlier_periods
        )
        .withColumn("prediction", _predict_from_counts(lit(1.0), is_known))
        .groupBy(period_col, (col("size_0") + col("size_1")).alias("n_train"))
        .agg(
            n_test,
            count_cases(~least(*is_known.values())).alias("n_unseen"),
            correct,
            accuracy,
        )
    )


def _with_training_counts(
    cases: DataFrame,
    period_col: str,
    sum_training_counts: Callable[[str, WindowSpec], Column],
) -> DataFrame:
    """Return cells with ``size_<label>`` and ``<feature>_n_<label>``, for periods whose training set has both labels."""
    cells = checkpoint(count_cells(cases, period_col))
    amounts = split_amount_by_label(col("n"))
    category_counts = sum_by_category(cells, [period_col], **amounts).filter(
        col(period_col).isNotNull()
    )
    class_counts = cells.groupBy(
        lit(_ALL).alias("feature"), lit("").alias("category"), period_col
    ).agg(
        *(
            coalesce(F.sum(amount), lit(0)).alias(name)
            for name, amount in amounts.items()
        )
    )
    # Each category has one row per period, so window partitions stay small regardless of the number of cases.
    category_window = Window.partitionBy("feature", "category")
    counts = measure(
        category_counts.unionByName(class_counts).withColumns(
            {name: sum_training_counts(name, category_window) for name in amounts}
        )
    )
    class_sizes = counts.view(
        lambda df: df.filter(
            (col("feature") == _ALL) & (col("n_0") > 0) & (col("n_1") > 0)
        )
        .select(period_col, "n_0", "n_1")
        .toDF(period_col, "size_0", "size_1")
    )
    return look_up_categories(
        lookup_join(cells, class_sizes, period_col), counts, list(amounts), [period_col]
    )


def _predict_from_counts(alpha: Column, is_known: dict[str, Column]) -> Column:
    def log_score(label: int) -> Column:
        class_size = col(f"size_{label}")
        log_likelihoods = (
            when(
                is_known[name],
                log(presence_likelihood(col(f"{name}_n_{label}"), class_size, alpha)),
            ).otherwise(0.0)
            for name in FEATURES
        )
        return sum(log_likelihoods, log(class_size))

    negative_score, positive_score = map(log_score, LABELS)
    return predict_label(positive_score - negative_score, tie_label=1)
