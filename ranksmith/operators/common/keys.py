"""Numeric surrogate keys for jobs that repeatedly join and aggregate on the same names."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, count_if, xxhash64

from ranksmith.operators.common.joins import lookup_join
from ranksmith.runtime.scratch import MaterializedTable, measure


def _hashed(name: str) -> Column:
    return xxhash64(name)


@dataclass(frozen=True)
class SurrogateKeys:
    """A surrogate key for each name in a table.

    Each key is a hash of the name, so other tables can derive their keys without a join. If any
    hashes collide, the names themselves are used as keys.
    """

    table: MaterializedTable
    """The input table, with the key in ``column`` and the original name in ``name``."""

    column: str
    of: Callable[[str], Column]
    """Builds the key expression for a column whose values are all names in the table."""

    @classmethod
    def assign(cls, df: DataFrame, column: str, **aggregates: Column) -> SurrogateKeys:
        """Assign keys to ``column``, which must be unique, and compute ``aggregates`` over the keyed table."""
        renamed_df = df.withColumnRenamed(column, "name")
        rows_per_key = count("*").over(Window.partitionBy(column))
        for key_fn in (_hashed, col):
            keyed_df = renamed_df.withColumn(column, key_fn("name")).withColumn(
                "_sharing", rows_per_key
            )
            materialized = measure(
                keyed_df, collisions=count_if(col("_sharing") > 1), **aggregates
            )
            if not materialized.totals["collisions"]:
                break
        return cls(
            materialized.like(materialized.frame.drop("_sharing")), column, key_fn
        )

    def named(self, values: DataFrame, *attributes: str) -> DataFrame:
        """Return every name and its ``attributes``, left-joined to ``values``, which has at most one row per key."""
        value_cols = [column for column in values.columns if column != self.column]
        joined = self.table.frame.join(values, self.column, "left")
        return joined.select(col("name").alias(self.column), *attributes, *value_cols)

    def restore(self, table: DataFrame | MaterializedTable, column: str) -> DataFrame:
        """Replace the keys in ``column`` with their original names. Keys may be repeated or skewed."""
        name_lookup = self.table.like(
            self.table.frame.select(self.column, "name").toDF(column, "_name")
        )
        return (
            lookup_join(table, name_lookup, column)
            .withColumn(column, col("_name"))
            .drop("_name")
        )
