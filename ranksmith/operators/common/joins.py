"""Skew-aware joins that broadcast a side only if its measured size is small, and salt hot keys otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ranksmith.runtime.limits import HOT_KEY_ROWS, get_broadcast_limit, can_broadcast
from ranksmith.runtime.scratch import MaterializedTable, measure

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 4096
_SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that have too many rows for one task, with helpers for a salted join.

    Rows with a hot key are spread over ``salts`` partitions, and the matching rows of the other
    side are replicated to each. Without hot keys, nothing is added to the query plan.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    salts: int = 1
    tasks: int = 1
    """The number of tasks needed to process the rows of all hot keys without overloading any task."""

    @classmethod
    def find(
        cls, table: DataFrame | MaterializedTable, columns: Sequence[str]
    ) -> HotKeys:
        """Detect hot keys by row count. Skips the scan if the table is known to be too small to have any."""
        df = as_dataframe(table)
        threshold = HOT_KEY_ROWS.of(df.sparkSession)
        if isinstance(table, MaterializedTable) and table.rows <= threshold:
            return cls(tuple(columns))
        hot_key_counts = (
            df.groupBy(xxhash64(*columns).alias("key"))
            .agg(count("*").alias("n"))
            .filter(col("n") > threshold)
            .orderBy(desc("n"), "key")
            .take(_MAX_HOT_KEYS)
        )
        if not hot_key_counts:
            return cls(tuple(columns))
        num_salts = min(_MAX_SALTS, 4 * hot_key_counts[0].n // threshold)
        num_tasks = sum(row.n for row in hot_key_counts) // threshold + 1
        return cls(
            tuple(columns),
            tuple(row.key for row in hot_key_counts),
            num_salts,
            num_tasks,
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def is_hot(self) -> Column:
        return xxhash64(*self.columns).isin(*self.hashes)

    @property
    def join_keys(self) -> list[str]:
        return [*self.columns, _SALT_COLUMN] if self else list(self.columns)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt hot-key rows with a hash of their content, so the salt is deterministic across task retries."""
        if not self:
            return df
        # Spark cannot hash map columns, so cast them to strings.
        hashable_cols = [
            col(name).cast("string") if "map<" in dtype else name
            for name, dtype in df.dtypes
        ]
        salt = pmod(F.hash(*hashable_cols), lit(self.salts))
        return df.withColumn(_SALT_COLUMN, when(self.is_hot, salt).otherwise(0))

    def join(
        self, salted_df: DataFrame, other: DataFrame, how: JoinType = "inner"
    ) -> DataFrame:
        """Join the result of :meth:`scatter` to ``other``, whose join keys must have the same types."""
        if self:
            max_salt = when(self.is_hot, self.salts - 1).otherwise(0)
            other = other.withColumn(_SALT_COLUMN, explode(sequence(lit(0), max_salt)))
        return salted_df.join(other, self.join_keys, how)


def lookup_join(
    table: DataFrame | MaterializedTable,
    lookup: DataFrame | MaterializedTable,
    on: str | Sequence[str],
    how: JoinType = "inner",
) -> DataFrame:
    """Join a large, possibly skewed ``table`` to a ``lookup`` table with few rows per key.

    The lookup table is materialized and measured first, unless it already is. If it is small, it is
    broadcast and ``table`` is not shuffled. Otherwise both sides are shuffled with the hot keys
    salted. Detecting those keys takes an extra scan of ``table``, so it should be cheap to read.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    materialized_lookup = (
        lookup if isinstance(lookup, MaterializedTable) else measure(lookup)
    )
    df = as_dataframe(table)
    if materialized_lookup.fits_broadcast:
        return df.join(broadcast(materialized_lookup.frame), join_keys, how)
    for key in join_keys:
        # Hot keys are identified by their hash, which depends on the data type but not on nullability.
        if dict(df.dtypes)[key] != dict(materialized_lookup.frame.dtypes)[key]:
            raise TypeError(f"join key {key!r} must have the same type on both sides")
    hot_keys = HotKeys.find(table, join_keys)
    return hot_keys.join(hot_keys.scatter(df), materialized_lookup.frame, how).drop(
        _SALT_COLUMN
    )


def join_group_aggregates(
    table: DataFrame | MaterializedTable,
    aggregates: MaterializedTable,
    on: str,
    count_col: str,
) -> DataFrame:
    """Join ``table`` to its ``aggregates`` grouped by ``on``, where ``count_col`` holds each key's row count.

    If the aggregates are too large to broadcast, only the most frequent keys are broadcast. Under a
    Zipf-like distribution these cover most rows, which avoid the shuffle, and no remaining key is hot.
    """
    df = as_dataframe(table)
    if aggregates.fits_broadcast or not can_broadcast(df.sparkSession, 0):
        return lookup_join(table, aggregates, on)
    n_rows = (
        table.rows
        if isinstance(table, MaterializedTable)
        else aggregates.frame.agg(F.sum(count_col)).first()[0] or 0
    )
    max_broadcast_keys = max(
        1,
        aggregates.rows * get_broadcast_limit(df.sparkSession) // (2 * aggregates.size),
    )
    # At most ``max_broadcast_keys`` keys can reach this row count.
    is_frequent = col(count_col) >= n_rows / max_broadcast_keys
    frequent_aggregates = measure(aggregates.frame.filter(is_frequent))
    if not frequent_aggregates.fits_broadcast:
        return lookup_join(table, aggregates, on)
    infrequent_df = lookup_join(df, frequent_aggregates, on, "left_anti").join(
        aggregates.frame.filter(~is_frequent), on
    )
    return lookup_join(df, frequent_aggregates, on).unionByName(infrequent_df)


def as_dataframe(table: DataFrame | MaterializedTable) -> DataFrame:
    return table.frame if isinstance(table, MaterializedTable) else table
