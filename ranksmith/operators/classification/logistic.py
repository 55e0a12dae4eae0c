"""Logistic regression on one-hot vectors, used as a baseline for Naive Bayes."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, when

from ranksmith.errors import ConvergenceError
from ranksmith.operators.classification.bayes import (
    split_amount_by_label,
    require_both_labels,
)
from ranksmith.operators.classification.features import (
    FEATURES,
    build_category_dictionary,
    count_cells,
    encode_features,
)
from ranksmith.operators.common.joins import lookup_join
from ranksmith.operators.common.small import create_small_dataframe
from ranksmith.runtime.scratch import checkpoint, measure

_POSITION_COLUMNS = [f"{name}_pos" for name in FEATURES]
_MAX_LBFGS_ITERATIONS = 5000


def predict_logistic(cases: DataFrame, l2_penalty: float = 0.0005) -> DataFrame:
    """Fit on the training cases and return the cases whose ``side`` is ``'test'``, with ``probability`` added.

    The model minimises the mean log loss plus ``l2_penalty`` times the sum of squared weights. It is fitted
    on weighted cells, so the cost of an iteration scales with the number of distinct cases, not the total.
    """
    cells = checkpoint(count_cells(cases, "side"))
    is_training = col("side") == "train"
    class_size_aggs = {
        name: F.sum(amount)
        for name, amount in split_amount_by_label(when(is_training, col("n"))).items()
    }
    encoded = measure(
        encode_features(cells, build_category_dictionary(cells)), **class_size_aggs
    )
    class_sizes = (encoded.totals["n_0"] or 0, encoded.totals["n_1"] or 0)
    require_both_labels(class_sizes)

    *weights, intercept = _fit_by_lbfgs(encoded.frame.filter(is_training), l2_penalty)
    weight_table = measure(
        create_small_dataframe(
            cases.sparkSession, enumerate(weights), "pos int, weight double"
        )
    )
    test_cells = encoded.frame.filter(~is_training)
    for position in _POSITION_COLUMNS:
        test_cells = lookup_join(
            test_cells,
            weight_table.renamed(pos=position, weight=f"{position}_weight"),
            position,
        )
    log_odds = sum(
        (col(f"{position}_weight") for position in _POSITION_COLUMNS), lit(intercept)
    )
    join_keys = ["label", *FEATURES]
    probabilities = test_cells.select(
        *join_keys, (1 / (1 + exp(-log_odds))).alias("probability")
    )
    return lookup_join(cases.filter(~is_training), probabilities, join_keys)


def _fit_by_lbfgs(train: DataFrame, l2_penalty: float) -> list[float]:
    # MLlib scales its L2 term by 1/2, so double regParam to compensate.
    estimator = LogisticRegression(
        weightCol="n",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-9,
        maxIter=_MAX_LBFGS_ITERATIONS,
    )
    model = estimator.fit(train)
    if model.summary.totalIterations >= _MAX_LBFGS_ITERATIONS:
        raise ConvergenceError(
            f"the logistic fit did not settle in {_MAX_LBFGS_ITERATIONS} passes"
        )
    return [*model.coefficients.toArray().tolist(), model.intercept]
