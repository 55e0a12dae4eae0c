"""Evaluate both Naive Bayes models on held-out cases. Cases need a ``side`` of ``'train'`` or ``'test'``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    lit,
    log1p,
    try_divide,
    when,
)

from ranksmith.functions.numbers import round_for_sorting
from ranksmith.operators.classification.bayes import (
    get_class_sizes,
    count_training_cells,
    fit_multinomial_nb,
    fit_presence_nb,
)
from ranksmith.operators.classification.features import count_cells
from ranksmith.operators.common.ordering import with_exclusive_running_total
from ranksmith.runtime.scratch import checkpoint

MODELS = {"presence": fit_presence_nb, "multinomial": fit_multinomial_nb}


def count_cases(condition: Column | None = None) -> Column:
    """Return an aggregate expression over cells that counts cases, optionally filtered by ``condition``."""
    return coalesce(
        F.sum("n" if condition is None else when(condition, col("n"))), lit(0)
    )


def accuracy_columns() -> list[Column]:
    """Return the ``n_test``, ``correct`` and ``accuracy`` aggregates for cells with a ``prediction`` column."""
    correct = count_cases(col("prediction") == col("label"))
    n_test = count_cases()
    return [
        n_test.alias("n_test"),
        correct.alias("correct"),
        try_divide(correct, n_test).alias("accuracy"),
    ]


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return ``(n_test, correct, accuracy)`` for unaggregated cases with a ``label`` and a ``prediction``."""
    return predictions.withColumn("n", lit(1)).agg(*accuracy_columns())


def compare_classifiers(cases: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Return ``(model, n_train, n_test, correct, accuracy)`` for both models on the same train/test split."""
    class_sizes, predictions = _score_held_out(cases, smoothing)
    return _aggregate_per_model(
        predictions,
        lit(sum(class_sizes)).cast("long").alias("n_train"),
        *accuracy_columns(),
    )


def compute_confusion_metrics(cases: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy, and label 0 precision and recall, including a majority-class baseline."""
    class_sizes, predictions = _score_held_out(cases)
    predictions["majority"] = predictions["presence"].withColumn(
        "prediction", lit(int(class_sizes[1] >= class_sizes[0]))
    )

    def count_outcome(label: int, prediction: int) -> Column:
        return count_cases((col("label") == label) & (col("prediction") == prediction))

    true_pos = count_outcome(1, 1)
    false_pos = count_outcome(0, 1)
    false_neg = count_outcome(1, 0)
    true_neg = count_outcome(0, 0)
    return _aggregate_per_model(
        predictions,
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        false_neg.alias("false_neg"),
        true_neg.alias("true_neg"),
        try_divide(true_pos + true_neg, count_cases()).alias("accuracy"),
        try_divide(true_neg, true_neg + false_neg).alias("precision_0"),
        try_divide(true_neg, true_neg + false_pos).alias("recall_0"),
    )


def compute_ranking_metrics(cases: DataFrame) -> DataFrame:
    """Return ``(model, n_pos, n_neg, auc, log_loss)``.

    The ROC AUC is exact. A running total of negatives over the sorted distinct margins counts
    the concordant positive-negative pairs without generating the pairs themselves.
    """
    _, predictions = _score_held_out(cases)
    margin = col("log_score_1") - col("log_score_0")
    is_positive = col("label") == 1
    loss = log1p(exp(when(is_positive, -margin).otherwise(margin)))
    margin_stats = checkpoint(
        reduce(
            DataFrame.unionByName,
            (
                cells.withColumn("model", lit(name))
                for name, cells in predictions.items()
            ),
        )
        .groupBy("model", round_for_sorting(margin).alias("margin"))
        .agg(
            count_cases(is_positive).alias("n_pos"),
            count_cases(~is_positive).alias("n_neg"),
            F.sum(col("n") * loss).alias("loss"),
        )
    )
    n_pos, n_neg = (coalesce(F.sum(name), lit(0)) for name in ("n_pos", "n_neg"))
    concordant_pairs = F.sum(col("n_pos") * (col("lower_neg") + col("n_neg") / 2))
    all_models = cases.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(predictions))).alias("model")
    )
    return (
        with_exclusive_running_total(
            margin_stats, "lower_neg", col("n_neg"), ["model"], ["margin"]
        )
        .unionByName(all_models, allowMissingColumns=True)
        .groupBy("model")
        .agg(
            n_pos.alias("n_pos"),
            n_neg.alias("n_neg"),
            try_divide(concordant_pairs, n_pos.cast("double") * n_neg).alias("auc"),
            try_divide(F.sum("loss"), n_pos + n_neg).alias("log_loss"),
        )
    )


def _score_held_out(
    cases: DataFrame, smoothing: float = 1.0
) -> tuple[tuple[int, int], dict[str, DataFrame]]:
    """Return the training set's class sizes and each model's predictions for the test cells."""
    cells = checkpoint(count_cells(cases, "side"))
    counts = count_training_cells(cells)
    test_cells = cells.filter(col("side") == "test")
    return get_class_sizes(counts), {
        name: fit(counts, smoothing).predict(test_cells) for name, fit in MODELS.items()
    }


def _aggregate_per_model(
    predictions: dict[str, DataFrame], *metrics: Column
) -> DataFrame:
    model_metrics = (
        cells.agg(lit(name).alias("model"), *metrics)
        for name, cells in predictions.items()
    )
    return reduce(DataFrame.unionByName, model_metrics)
