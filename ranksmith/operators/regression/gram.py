"""Compute the Gram matrix and moment vector of a regression as additive, mergeable aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    floor,
    get,
    lit,
    posexplode,
    sequence,
    size,
)

# Number of cells from one matrix row that are summed in a single aggregation row.
_TILE_SIZE = 16


def compute_normal_equations(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(*keys, i, j, gram, moment)`` for rows with a response ``y`` and a feature array ``x``.

    With ``x0 = 1`` for the intercept, ``gram`` sums ``xi * xj`` and ``moment`` sums ``xi * y``.
    The feature count may vary by group. All sums are computed in one pass with one partial aggregation.
    """
    last_tile = floor((size("x") - 1) / _TILE_SIZE).cast("int")
    tile_start = col("tile") * _TILE_SIZE
    cell_sums = [
        F.sum(col("xi") * get("x", tile_start + offset)) for offset in range(_TILE_SIZE)
    ]
    return (
        df.select(*keys, "y", concat(array(lit(1.0)), "x").alias("x"))
        .select("*", explode(sequence(lit(0), last_tile)).alias("tile"))
        .select("*", posexplode("x").alias("i", "xi"))
        .groupBy(*keys, "i", "tile")
        .agg(
            array(*cell_sums).alias("cells"),
            F.sum(col("xi") * col("y")).alias("moment"),
        )
        .select("*", posexplode("cells").alias("offset", "gram"))
        .filter(col("gram").isNotNull())
        .select(*keys, "i", (tile_start + col("offset")).alias("j"), "gram", "moment")
    )


def compute_gram_matrix(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return compute_normal_equations(df, keys).drop("moment")


def compute_moment_vector(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return compute_normal_equations(df, keys).filter(col("j") == 0).drop("j", "gram")
