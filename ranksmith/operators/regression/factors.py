"""Tall-and-skinny QR (TSQR): reduce any number of rows to one small R factor per group.

For the matrix with columns ``[1, x1, ..., xp, y]``, the upper triangular factor ``R`` of its QR
decomposition is sufficient for least squares. Stacked R factors reduce to the R factor of all their rows,
so each task reduces its own rows and only R factors are shuffled. Unlike sums of products, which built-in
aggregate functions could compute, this does not lose precision on features whose values are far from zero.

A factor table has the group keys, the row count ``n``, each column's minimum (``low``) and maximum
(``high``), and ``factor``: at most ``n`` rows of ``R``, flattened in row-major order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, lit, posexplode, when
from pyspark.sql.types import StructType

from ranksmith.functions.vectors import to_list_array, to_matrix
from ranksmith.runtime.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# A feature is collinear if the preceding features leave less than this fraction of its variance unexplained.
SINGULARITY_TOLERANCE = 1e-9

_FACTOR_FIELDS = "n bigint, low array<double>, high array<double>, factor array<double>"

Batches = Iterator[pa.RecordBatch]


def factorize(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the factor table for rows with a response ``y`` and a feature array ``x``. Values must be finite."""
    return merge_factors(compute_partial_factors(df, keys), keys)


def compute_partial_factors(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute a factor table with one row per group and input partition, without a shuffle."""
    key_names = list(keys)

    def to_factor_batches(batches: Batches) -> Batches:
        for batch in batches:
            ones = np.ones(batch.num_rows, dtype=np.int64)
            key_columns = {name: batch[name] for name in key_names}
            yield pa.record_batch(
                {
                    **key_columns,
                    "n": ones,
                    **dict.fromkeys(("low", "high", "factor"), batch["row"]),
                }
            )

    matrix = df.select(*keys, concat(array(lit(1.0)), "x", array("y")).alias("row"))
    grouped = matrix.sortWithinPartitions(*keys) if keys else matrix
    return grouped.mapInArrow(
        lambda batches: _merge_consecutive_factors(
            to_factor_batches(batches), key_names
        ),
        _schema(df, keys, _FACTOR_FIELDS),
    )


def merge_factors(factors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge factor table rows by key. Each group has at most one small row per input partition to merge."""
    key_names = list(keys)
    grouped = (
        factors.repartition(*keys).sortWithinPartitions(*keys)
        if keys
        else factors.repartition(1)
    )
    return grouped.mapInArrow(
        lambda batches: _merge_consecutive_factors(batches, key_names),
        _schema(factors, keys, _FACTOR_FIELDS),
    )


def solve_factors(factors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(*keys, i, n, singular, coefficient)``, intercept first. Singular groups have null coefficients."""
    key_names = list(keys)

    def solve_batches(batches: Batches) -> Batches:
        for batch, width in _split_batches_by_width(batches):
            r_factors = _compute_r_factors(
                to_matrix(batch["factor"], width), _compute_row_offsets(batch, width)
            )
            singular = is_singular(
                r_factors,
                to_matrix(batch["low"], width),
                to_matrix(batch["high"], width),
            )
            r_factors[singular] = np.eye(width)
            coefficients = np.linalg.solve(
                r_factors[:, :-1, :-1], r_factors[:, :-1, -1:]
            )[..., 0]
            passthrough_columns = {name: batch[name] for name in [*key_names, "n"]}
            yield pa.record_batch(
                {
                    **passthrough_columns,
                    "singular": singular,
                    "fitted": to_list_array(coefficients),
                }
            )

    solved = factors.mapInArrow(
        solve_batches,
        _schema(factors, keys, "n bigint, singular boolean, fitted array<double>"),
    )
    return solved.select("*", posexplode("fitted").alias("i", "value")).select(
        *keys,
        "i",
        "n",
        "singular",
        when(~col("singular"), col("value")).alias("coefficient"),
    )


def is_singular(
    r_factor: np.ndarray, min_values: np.ndarray, max_values: np.ndarray
) -> np.ndarray:
    """Return whether any feature is constant or collinear, for one R factor or a stack of them."""
    # Below the intercept row, each feature's column represents the mean-centered feature.
    centered = r_factor[..., 1:-1, 1:-1]
    with np.errstate(all="ignore"):
        unexplained_fraction = (
            np.diagonal(centered, axis1=-2, axis2=-1)
            / np.hypot.reduce(centered, axis=-2)
        ) ** 2
    return ~(
        (unexplained_fraction >= SINGULARITY_TOLERANCE)
        & (min_values < max_values)[..., 1:-1]
    ).all(axis=-1)


def _schema(df: DataFrame, keys: Sequence[str], fields_ddl: str) -> StructType:
    return StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(fields_ddl)]
    )


def _merge_consecutive_factors(batches: Batches, keys: list[str]) -> Batches:
    """Merge consecutive factor rows with equal keys, holding only one batch in memory at a time."""
    pending, pending_width = None, None
    for batch, width in _split_batches_by_width(batches):
        if width == pending_width:
            batch = pa.concat_batches([pending.cast(batch.schema), batch])
        elif pending is not None:
            yield pending
        reduced = _reduce_batch(batch, keys, width)
        yield reduced.slice(0, reduced.num_rows - 1)
        pending = reduced.slice(reduced.num_rows - 1)
        pending_width = width
    if pending is not None:
        yield pending


def _reduce_batch(batch: pa.RecordBatch, keys: list[str], width: int) -> pa.RecordBatch:
    is_group_start = np.arange(batch.num_rows) == 0
    for key in keys:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_group_start[1:] |= codes[1:] != codes[:-1]
    group_starts = np.flatnonzero(is_group_start)
    n = np.add.reduceat(batch["n"].to_numpy(), group_starts)
    r_factors = _compute_r_factors(
        to_matrix(batch["factor"], width),
        _compute_row_offsets(batch, width)[group_starts],
    )
    row_mask = np.arange(width) < n[:, None]
    end_offsets = np.cumsum(np.minimum(n, width) * width)
    return pa.record_batch(
        {
            **{key: batch[key].take(group_starts) for key in keys},
            "n": n,
            "low": to_list_array(
                np.minimum.reduceat(to_matrix(batch["low"], width), group_starts)
            ),
            "high": to_list_array(
                np.maximum.reduceat(to_matrix(batch["high"], width), group_starts)
            ),
            "factor": pa.ListArray.from_arrays(
                np.append(0, end_offsets).astype(np.int32), r_factors[row_mask].ravel()
            ),
        }
    )


def _compute_r_factors(rows: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    """Compute the R factor of each group of ``rows``, zero-padding groups to power-of-two heights for batched QR."""
    width = rows.shape[1]
    group_sizes = np.diff(group_starts, append=len(rows))
    padded_heights = 2 ** np.ceil(np.log2(np.maximum(group_sizes, width))).astype(int)
    padded = np.vstack([rows, np.zeros(width)])
    r_factors = np.empty((len(group_starts), width, width))
    for height in np.unique(padded_heights):
        group_mask = padded_heights == height
        offsets = np.arange(height)
        row_indices = np.where(
            offsets < group_sizes[group_mask, None],
            group_starts[group_mask, None] + offsets,
            len(rows),
        )
        r_factors[group_mask] = np.linalg.qr(padded[row_indices], mode="r")
    return r_factors


def _split_batches_by_width(batches: Batches) -> Iterator[tuple[pa.RecordBatch, int]]:
    for batch in batches:
        widths = batch["low"].value_lengths().to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(widths, prepend=0)), len(widths)]
        ):
            yield batch.slice(start, end - start), int(widths[start])


def _compute_row_offsets(batch: pa.RecordBatch, width: int) -> np.ndarray:
    row_counts = batch["factor"].value_lengths().to_numpy() // width
    return np.cumsum(row_counts) - row_counts
