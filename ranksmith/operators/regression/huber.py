"""Robust regression with Huber loss, which is quadratic for small residuals and linear for large ones."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ranksmith.errors import ConvergenceError
from ranksmith.functions.numbers import all_finite
from ranksmith.operators.common.small import create_small_dataframe, sum_over_batches
from ranksmith.operators.regression.least_squares import INTERCEPT, QRFactor

# Weight of the outlier rows in the approximate Hessian. 0 gives a Newton step, which converges
# quickly; 1 gives an iteratively reweighted least squares (IRLS) step, which always lowers the loss.
_DAMPING_LEVELS = (1e-9, 0.1, 1.0)


def fit_huber(
    df: DataFrame,
    response: str,
    features: Sequence[str],
    threshold: float = 2.0,
    max_passes: int = 200,
) -> DataFrame:
    """Minimise the Huber loss over the valid rows and return ``(term, coefficient, n, mean_loss)``.

    ``threshold`` is in units of the response. The solver starts from the least-squares solution.
    Each pass over the data evaluates one candidate step per damping level and keeps the best.
    """
    factor = QRFactor.of(df, response, features)
    ols_coefficients = factor.coefficients()
    # Optimise in whitened coordinates, where the features are uncorrelated and have unit scale.
    to_whitened = factor.triangle[:-1, :-1] / math.sqrt(factor.n)
    from_whitened = np.linalg.inv(to_whitened)
    valid_df = df.filter(all_finite([response, *features])).select(*features, response)

    candidates = np.array([to_whitened @ ols_coefficients])
    for _ in range(max_passes):
        stats = (
            _evaluate_candidates(valid_df, from_whitened, candidates, threshold)
            / factor.n
        )
        losses = stats[:, 0, 0]
        best_idx = np.argmax(losses <= losses.min() * (1 + 1e-12))
        beta, neg_gradient = candidates[best_idx], stats[best_idx, 1]
        if np.abs(neg_gradient).max() <= 1e-10 * threshold + 1e-14 * np.abs(beta).max():
            terms = zip((INTERCEPT, *features), from_whitened @ beta, strict=True)
            rows = [
                (term, coefficient, factor.n, losses[best_idx])
                for term, coefficient in terms
            ]
            return create_small_dataframe(
                df.sparkSession,
                rows,
                "term string, coefficient double, n bigint, mean_loss double",
            )
        inlier_gram, outlier_gram = np.split(stats[best_idx, 2:], 2)
        candidates = np.array(
            [
                beta
                + np.linalg.lstsq(inlier_gram + damping * outlier_gram, neg_gradient)[0]
                for damping in _DAMPING_LEVELS
            ]
        )
    raise ConvergenceError(f"the Huber fit did not settle in {max_passes} passes")


def _evaluate_candidates(
    valid_df: DataFrame,
    from_whitened: np.ndarray,
    candidates: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return each candidate's loss, negative gradient, inlier Gram matrix and weighted outlier Gram matrix, stacked."""
    n_coefficients = len(from_whitened)
    shape = (len(candidates), 2 + 2 * n_coefficients, n_coefficients)

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        *feature_columns, y = (column.to_numpy() for column in batch.columns)
        design = np.column_stack([np.ones(len(y)), *feature_columns]) @ from_whitened
        result = np.zeros(shape)
        for candidate, stats in zip(candidates, result, strict=True):
            residual = y - design @ candidate
            clipped = np.clip(residual, -threshold, threshold)
            is_outlier = clipped != residual
            inliers = design[~is_outlier]
            outliers = design[is_outlier]
            stats[0, 0] = clipped @ (residual - clipped / 2)
            stats[1] = clipped @ design
            stats[2:] = np.vstack(
                [
                    inliers.T @ inliers,
                    (outliers.T * (clipped[is_outlier] / residual[is_outlier]))
                    @ outliers,
                ]
            )
        return result

    return sum_over_batches(valid_df, compute_batch_stats, shape)
