"""Deterministic key-based splits and samples, independent of partitioning and row order."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ranksmith.runtime.scratch import measure

# Default training fraction and sample size.
TRAIN_FRACTION = 0.7
SAMPLE_SIZE = 40_000


def is_training(
    key: str, fraction: float = TRAIN_FRACTION, seed: str = "split"
) -> Column:
    """Return a predicate that is true for about ``fraction`` of keys: those with a salted MD5 below a threshold."""
    if not 0 < fraction < 1:
        raise ValueError("the training share must lie strictly between 0 and 1")
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    return digest < format(int(fraction * 16**8), "08x")


def train_test_split(
    df: DataFrame, key: str, fraction: float = TRAIN_FRACTION, seed: str = "split"
) -> DataFrame:
    """Add ``side``, either ``'train'`` or ``'test'``. Rows with the same key go to the same split."""
    return df.withColumn(
        "side", when(is_training(key, fraction, seed), "train").otherwise("test")
    )


def with_fold(df: DataFrame, key: str, num_folds: int = 5) -> DataFrame:
    """Add a 0-based ``fold``, computed as the integer ``key`` modulo ``num_folds``."""
    return df.withColumn("fold", pmod(key, lit(num_folds)).cast("int"))


def sample_n(
    df: DataFrame, key: str, n: int = SAMPLE_SIZE, seed: str = "sample"
) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or return all rows if there are at most ``n``.

    The sample is the ``n`` rows with the smallest hashes of the unique ``key``. A hash threshold first
    filters the input to slightly more than ``n`` rows, so the final sort does not grow with the table.
    """
    row_count = df.count()
    if row_count <= n:
        return df
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 1)
    fraction = (n + 6 * math.sqrt(n) + 20) / row_count
    while True:
        candidates = measure(
            df if fraction >= 1 else df.filter(key_hash < int(fraction * 2**63))
        )
        if candidates.rows >= n:
            return candidates.frame.orderBy(key_hash, key).limit(n)
        fraction *= 2
