"""Least-squares regression with an intercept, fitted per group or over a whole DataFrame."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from ranksmith.errors import SingularFitError
from ranksmith.functions.numbers import all_finite, is_finite
from ranksmith.operators.regression.factors import factorize, is_singular, solve_factors

INTERCEPT = "intercept"


def build_design_rows(
    df: DataFrame, response: str, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*keys, y, x)`` for the valid rows: those whose response and features are all finite."""
    return df.filter(all_finite([response, *features])).select(
        *keys,
        col(response).cast("double").alias("y"),
        array(*features).cast("array<double>").alias("x"),
    )


def fit_groups(design_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit one model per group of ``(*keys, y, x)`` rows and return ``(*keys, i, n, singular, coefficient)``.

    Supports any number and size of groups.
    """
    return solve_factors(factorize(design_df, keys), keys)


def term_name_expr(features: Sequence[str]) -> Column:
    """Return an expression that maps the coefficient index ``i`` to its term name."""
    return lit([INTERCEPT, *features])[col("i")]


@dataclass(frozen=True)
class QRFactor:
    """One row of a factor table, holding the sufficient statistics for a linear fit over ``n`` rows."""

    n: int
    low: np.ndarray
    high: np.ndarray
    triangle: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, response: str, features: Sequence[str]) -> QRFactor:
        """Compute the QR factor of the valid rows in a single pass."""
        return cls.merged(
            factorize(build_design_rows(df, response, features)).collect(),
            len(features),
        )

    @classmethod
    def merged(cls, partials: Sequence[Row], n_features: int) -> QRFactor:
        width = n_features + 2
        stacked = np.vstack(
            [
                *(np.reshape(row.factor, (-1, width)) for row in partials),
                np.zeros((width, width)),
            ]
        )
        return cls(
            sum(row.n for row in partials),
            np.min([*(row.low for row in partials), np.full(width, np.inf)], axis=0),
            np.max([*(row.high for row in partials), np.full(width, -np.inf)], axis=0),
            np.linalg.qr(stacked, mode="r"),
        )

    @property
    def singular(self) -> bool:
        return bool(is_singular(self.triangle, self.low, self.high))

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant columns, ordered as intercept, features, response."""
        return self.low < self.high

    def coefficients(self, penalty: float = 0.0) -> np.ndarray:
        """Minimise the mean squared residual plus ``penalty`` times the squared feature coefficients."""
        if self.n == 0 or (penalty == 0 and self.singular):
            raise SingularFitError(
                f"no unique fit over {self.n} usable rows: a feature is constant or follows from the others"
            )
        # Apply the ridge penalty by appending one row per feature, which shrinks its coefficient towards zero.
        ridge_rows = math.sqrt(self.n * penalty) * np.eye(len(self.triangle))[1:-1]
        r_factor = np.linalg.qr(np.vstack([self.triangle, ridge_rows]), mode="r")
        return np.linalg.solve(r_factor[:-1, :-1], r_factor[:-1, -1])

    def squared_residuals(self, coefficients: np.ndarray) -> float:
        """Return the residual sum of squares on these rows for the given coefficients."""
        return float(np.sum((self.triangle @ np.append(coefficients, -1.0)) ** 2))

    def rmse(self, coefficients: np.ndarray) -> float:
        return math.sqrt(self.squared_residuals(coefficients) / self.n)


@dataclass(frozen=True)
class LinearModel:
    response: str
    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    """The intercept, followed by one coefficient per feature."""

    rmse: float

    def prediction(self) -> Column:
        """Return the predicted response, which is null unless all features are finite."""
        intercept, *slopes = self.coefficients
        terms = (
            slope * col(feature)
            for slope, feature in zip(slopes, self.features, strict=True)
        )
        return when(all_finite(self.features), sum(terms, lit(intercept)))

    def score(self, df: DataFrame, outlier_rmses: float = 3.0) -> DataFrame:
        """Add ``prediction`` and ``is_outlier`` columns. The latter is null where the residual is undefined."""
        exceeds_threshold = (
            F.abs(col(self.response) - col("prediction")) > outlier_rmses * self.rmse
        )
        return df.withColumn("prediction", self.prediction()).withColumn(
            "is_outlier", when(is_finite(self.response), exceeds_threshold)
        )


def fit_ols(df: DataFrame, response: str, features: Sequence[str]) -> LinearModel:
    """Fit ordinary least squares on the valid rows. Raise ``SingularFitError`` if there is no unique solution."""
    factor = QRFactor.of(df, response, features)
    coefficients = factor.coefficients()
    return LinearModel(
        response,
        tuple(features),
        tuple(coefficients.tolist()),
        factor.rmse(coefficients),
    )
