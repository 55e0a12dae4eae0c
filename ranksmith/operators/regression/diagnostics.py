"""Diagnostics and validation for least-squares fits."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

from ranksmith.errors import SingularFitError
from ranksmith.functions.numbers import all_finite
from ranksmith.operators.common.small import collect_at_most, create_small_dataframe
from ranksmith.operators.regression.factors import factorize
from ranksmith.operators.regression.least_squares import (
    INTERCEPT,
    QRFactor,
    build_design_rows,
    fit_ols,
)

RIDGE_PENALTIES = (0.0, 0.001, 0.01, 0.1, 1.0)

_MAX_FOLDS = 1000


def summarize_fit(df: DataFrame, response: str, features: Sequence[str]) -> DataFrame:
    """Return ``(term, coefficient, std_error, n, rmse, r_squared)`` for the fit over all valid rows."""
    factor = QRFactor.of(df, response, features)
    coefficients = factor.coefficients()
    residual_sum_squares = factor.squared_residuals(coefficients)
    degrees_of_freedom = factor.n - len(coefficients)
    r_squared = (
        1 - residual_sum_squares / np.sum(factor.triangle[1:, -1] ** 2)
        if factor.varies[-1]
        else None
    )
    rows = [
        (
            term,
            coefficient,
            (
                math.sqrt(residual_sum_squares / degrees_of_freedom * unscaled_variance)
                if degrees_of_freedom
                else None
            ),
            factor.n,
            factor.rmse(coefficients),
            r_squared,
        )
        for term, coefficient, unscaled_variance in zip(
            (INTERCEPT, *features),
            coefficients,
            _inverse_gram_diagonal(factor.triangle[:-1, :-1]),
            strict=True,
        )
    ]
    schema = "term string, coefficient double, std_error double, n bigint, rmse double, r_squared double"
    return create_small_dataframe(df.sparkSession, rows, schema)


def compute_collinearity(
    df: DataFrame, response: str, features: Sequence[str]
) -> DataFrame:
    """Return ``(feature, other_feature, correlation, inflation)`` over the valid rows.

    ``correlation`` is null if either feature is constant. ``inflation`` is the variance inflation
    factor (VIF) of ``feature``, and is null if the fit is singular.
    """
    factor = QRFactor.of(df, response, features)
    centered = factor.triangle[1:-1, 1:-1]
    has_variance = factor.varies[1:-1]
    scaled = centered / np.where(has_variance, np.hypot.reduce(centered, axis=0), 1.0)
    correlations = np.clip(scaled.T @ scaled, -1.0, 1.0)
    vifs = (
        [None] * len(features)
        if factor.singular
        else np.maximum(_inverse_gram_diagonal(scaled), 1.0)
    )
    rows = [
        (
            features[i],
            features[j],
            correlations[i, j] if has_variance[i] and has_variance[j] else None,
            vifs[i],
        )
        for i, j in permutations(range(len(features)), 2)
    ]
    schema = (
        "feature string, other_feature string, correlation double, inflation double"
    )
    return create_small_dataframe(df.sparkSession, rows, schema)


def compute_holdout_errors(
    df: DataFrame, response: str, features: Sequence[str]
) -> DataFrame:
    """Return ``(side, n, rmse, mae, r_squared)`` for a model fitted on the rows whose ``side`` is ``'train'``."""
    model = fit_ols(df.filter(col("side") == "train"), response, features)
    residual = col(response) - model.prediction()
    mse = avg(residual * residual)
    return (
        df.filter(all_finite([response, *features]))
        .groupBy("side")
        .agg(
            count("*").alias("n"),
            sqrt(mse).alias("rmse"),
            avg(F.abs(residual)).alias("mae"),
            when(
                F.min(response) < F.max(response),
                1 - try_divide(mse, var_pop(response)),
            ).alias("r_squared"),
        )
    )


def cross_validate_ridge(
    df: DataFrame,
    response: str,
    features: Sequence[str],
    penalties: Sequence[float] = RIDGE_PENALTIES,
) -> DataFrame:
    """Return ``(penalty, fold, n_test, rmse)``, scoring each ``fold`` with a ridge fit on the other folds.

    The input is scanned once regardless of the number of penalties and folds: one R factor per fold is
    enough for both fitting and scoring. ``rmse`` is null where the training folds give no unique fit.
    """
    folds = collect_at_most(
        factorize(build_design_rows(df, response, features, ["fold"]), ["fold"]),
        _MAX_FOLDS,
        "folds",
    )
    rows = []
    for held_out in folds:
        test = QRFactor.merged([held_out], len(features))
        train = QRFactor.merged(
            [fold for fold in folds if fold is not held_out], len(features)
        )
        for penalty in penalties:
            try:
                rmse = test.rmse(train.coefficients(penalty))
            except SingularFitError:
                rmse = None
            rows.append((penalty, held_out.fold, test.n, rmse))
    return create_small_dataframe(
        df.sparkSession, rows, "penalty double, fold int, n_test bigint, rmse double"
    )


def _inverse_gram_diagonal(r_factor: np.ndarray) -> np.ndarray:
    return np.sum(np.linalg.inv(r_factor) ** 2, axis=1)
