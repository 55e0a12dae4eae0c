"""Order-dependent group operations that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from ranksmith.functions.numbers import round_for_sorting
from ranksmith.operators.common.joins import HotKeys, as_dataframe
from ranksmith.runtime.scratch import MaterializedTable, checkpoint

SLICE_COLUMN = "_slice"


def order_by_score_desc(score_col: str, tiebreak_col: str) -> list[Column]:
    """Return sort expressions for ``score_col`` descending (to nine decimals), then ``tiebreak_col`` ascending."""
    return [round_for_sorting(score_col).desc(), asc(tiebreak_col)]


def top_k(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each input partition shuffles at most ``k``
    rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def global_top_k(df: DataFrame, score_col: str, tiebreak_col: str, k: int) -> DataFrame:
    """Return the first ``k`` rows by :func:`order_by_score_desc`, with a 1-based rank in ``place``."""
    entry = struct(
        -round_for_sorting(score_col), tiebreak_col, struct(*df.columns).alias("row")
    )
    top_df = (
        df.orderBy(*order_by_score_desc(score_col, tiebreak_col))
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("best"))
    )
    ranked_df = top_df.select(posexplode("best.row").alias("pos", "row"))
    return ranked_df.select((col("pos") + 1).alias("place"), "row.*")


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_k(df, group_by, order_by, 1).drop("place")


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows of the group (0 for the first row).

    Each group is split into consecutive slices. The running total is computed within each slice and
    offset by the totals of the preceding slices. ``slice_by`` may supply a slice number that is
    non-decreasing in ``order_by`` order; otherwise the rows are range-partitioned to derive one.
    """
    if slice_by is None:
        sliced_df = _with_partition_id(df.repartitionByRange(*group_by, *order_by))
    else:
        sliced_df = df.withColumn(SLICE_COLUMN, slice_by)

    def sum_preceding(
        column: Column | str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(column).over(window), lit(0))

    slice_keys = [*group_by, SLICE_COLUMN]
    offsets = (
        sliced_df.groupBy(*slice_keys)
        .agg(F.sum(value).alias("_total"))
        .select(
            *slice_keys,
            sum_preceding("_total", group_by, [SLICE_COLUMN]).alias("_offset"),
        )
    )
    return sliced_df.join(offsets, slice_keys).select(
        *df.columns,
        (col("_offset") + sum_preceding(value, slice_keys, order_by)).alias(output_col),
    )


@dataclass(frozen=True)
class OrderedLists:
    """An ordered list of strings per key, concatenated with ``separator``. See :func:`concat_in_order`."""

    key: str
    separator: str
    whole: DataFrame
    """``(key, total, joined)`` for the keys that are not hot."""

    pieces: DataFrame | None
    """The same columns for consecutive slices of hot keys' lists, numbered in ``SLICE_COLUMN``, if there are any."""

    def rows(self) -> DataFrame:
        """Return ``(key, total, joined)`` for all keys. Only this step needs a hot key's list to fit in one row."""
        if self.pieces is None:
            return self.whole
        return self.whole.unionByName(
            _concat_groups(self.pieces, [self.key], [SLICE_COLUMN], self.separator)
        )


def concat_in_order(
    table: DataFrame | MaterializedTable,
    key: str,
    order_by: Sequence[str],
    text: Column,
    weight: Column,
    separator: str,
) -> OrderedLists:
    """For each key, concatenate ``text`` in order into ``joined`` and sum ``weight`` into ``total``.

    Hot-key rows are range-partitioned, so multiple tasks sort and concatenate them.
    """
    hot_keys = HotKeys.find(table, [key])
    items = as_dataframe(table).select(
        key, *order_by, weight.alias("total"), text.alias("joined")
    )
    if not hot_keys:
        return OrderedLists(
            key, separator, _concat_groups(items, [key], order_by, separator), None
        )
    hot_slices = _with_partition_id(
        items.filter(hot_keys.is_hot).repartitionByRange(hot_keys.tasks, key, *order_by)
    )
    non_hot_lists = _concat_groups(
        items.filter(~hot_keys.is_hot), [key], order_by, separator
    )
    return OrderedLists(
        key,
        separator,
        non_hot_lists,
        _concat_groups(hot_slices, [key, SLICE_COLUMN], order_by, separator),
    )


def _concat_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], separator: str
) -> DataFrame:
    sorted_items = sort_array(collect_list(struct(*order_by, "joined")))
    return df.groupBy(*group_by).agg(
        F.sum("total").alias("total"),
        array_join(sorted_items["joined"], separator).alias("joined"),
    )


def _with_partition_id(df: DataFrame) -> DataFrame:
    """Add the partition ID to range-partitioned rows. Range bounds are sampled, so the result is checkpointed."""
    return checkpoint(df.withColumn(SLICE_COLUMN, spark_partition_id()))
