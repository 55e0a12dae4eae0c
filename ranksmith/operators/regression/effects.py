"""Two-way fixed effects: least squares on two categorical features, with one effect per category."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    posexplode,
    sort_array,
    struct,
)

from ranksmith.errors import ConvergenceError
from ranksmith.operators.common.joins import lookup_join
from ranksmith.operators.common.small import create_small_dataframe, sum_over_batches
from ranksmith.runtime.scratch import cached, measure


def fit_two_way_effects(
    df: DataFrame, response: str, wide: str, narrow: str, tolerance: float = 1e-12
) -> DataFrame:
    """Return ``(wide, narrow, n, mean, fitted)`` for every observed pair of non-null categories.

    Rows are aggregated to one cell per pair, without one-hot encoding. The effects of ``wide``, which
    may have any cardinality, are eliminated by demeaning. The effects of ``narrow`` form a single
    vector, solved by preconditioned conjugate gradient with one pass over the cells per iteration, until
    no category's mean residual exceeds ``tolerance`` times the largest absolute mean response.
    """
    cells = measure(
        df.groupBy(col(wide).alias("wide"), col(narrow).alias("narrow")).agg(
            count("*").alias("n"), avg(response).alias("mean")
        ),
        scale=F.max(F.abs("mean")),
    )
    categories = cells.frame.agg(sort_array(collect_set("narrow")).alias("names"))
    category_index = measure(
        categories.select(posexplode("names").alias("slot", "narrow"))
    )
    indexed_cells = lookup_join(cells, category_index, "narrow")

    # Each ``wide`` category has at most one cell per ``narrow`` category, which bounds the list and window sizes.
    grouped = indexed_cells.groupBy("wide").agg(
        collect_list(struct("slot", "n", "mean")).alias("cells")
    )
    with cached(measure(grouped.select("cells"))) as groups:
        residuals, row_counts = _compute_centered_sums(
            groups.frame, category_index.rows, lambda index, mean: mean
        )
        effects = _solve_conjugate_gradient(
            lambda vector: _compute_centered_sums(
                groups.frame, category_index.rows, lambda index, mean: vector[index]
            )[0],
            residuals,
            row_counts,
            tolerance * (cells.totals["scale"] or 0),
        )
    effects_df = create_small_dataframe(
        df.sparkSession, enumerate(effects.tolist()), "slot int, effect double"
    )
    wide_window = Window.partitionBy("wide")
    wide_effect = F.sum(col("n") * (col("mean") - col("effect"))).over(
        wide_window
    ) / F.sum("n").over(wide_window)
    fitted = lookup_join(
        indexed_cells, category_index.like(effects_df), "slot"
    ).withColumn("fitted", col("effect") + wide_effect)
    return fitted.select("wide", "narrow", "n", "mean", "fitted").toDF(
        wide, narrow, "n", "mean", "fitted"
    )


def _compute_centered_sums(
    groups: DataFrame,
    n_categories: int,
    value_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return, per ``narrow`` category, the row-weighted sum of ``value_fn`` demeaned by ``wide``, and the row count."""

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        narrow_index, n, mean = (
            field.to_numpy() for field in batch["cells"].flatten().flatten()
        )
        wide_index = np.repeat(
            np.arange(batch.num_rows), batch["cells"].value_lengths().to_numpy()
        )
        values = value_fn(narrow_index, mean)
        centered = (
            values
            - (np.bincount(wide_index, n * values) / np.bincount(wide_index, n))[
                wide_index
            ]
        )
        return np.array(
            [
                np.bincount(narrow_index, n * centered, n_categories),
                np.bincount(narrow_index, n, n_categories),
            ]
        )

    return sum_over_batches(groups, compute_batch_sums, (2, n_categories))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    residual: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve a consistent semidefinite system. In exact arithmetic this takes at most one iteration per unknown."""
    solution = np.zeros_like(residual)
    direction = residual / preconditioner
    max_iterations = 100 + 10 * len(residual)
    for _ in range(max_iterations):
        if np.abs(residual / preconditioner).max(initial=0) <= tolerance:
            return solution
        residual_norm_sq = residual @ (residual / preconditioner)
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / preconditioner
            + residual @ (residual / preconditioner) / residual_norm_sq * direction
        )
    raise ConvergenceError(f"the effects did not settle in {max_iterations} steps")
