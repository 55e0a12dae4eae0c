"""Deduplication and batching for change feeds with duplicate and late-arriving events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, percentile_approx, timestamp_diff

from ranksmith.operators.common.ordering import first_per_group


def get_latest_changes(
    changes: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest change for each ``key`` by ``version_cols``, typically (event time, event id)."""
    return first_per_group(changes, [key], [desc(column) for column in version_cols])


def filter_newer_changes(
    changes: DataFrame, applied: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest change for each key, unless ``applied`` already has the same or a later version.

    Rows of ``applied`` with a null version have never been updated, so any change counts as newer.
    """
    applied_versions = (
        applied.filter(col(version_cols[0]).isNotNull())
        .join(changes.select(key).distinct(), key, "left_semi")
        .select(key, *version_cols, lit(True).alias("_applied"))
    )
    candidates = changes.withColumn("_applied", lit(False)).unionByName(
        applied_versions, allowMissingColumns=True
    )
    return (
        get_latest_changes(candidates, key, [*version_cols, "_applied"])
        .filter(~col("_applied"))
        .drop("_applied")
    )


def split_by_arrival(
    feed: DataFrame, num_batches: int, arrival_col: str = "received_at"
) -> list[DataFrame]:
    """Split a feed by arrival time into consecutive batches of similar size, with each row in exactly one."""
    # Count whole seconds in the column's own timestamp type, so the session time zone cannot shift them.
    seconds = timestamp_diff(
        "SECOND",
        lit("1970-01-01").cast(feed.schema[arrival_col].dataType),
        col(arrival_col),
    )
    fractions = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        sorted(
            set(feed.agg(percentile_approx(seconds, fractions, 100)).first()[0] or [])
        )
        if fractions
        else []
    )
    batches, remaining = [], feed
    for bound in bounds:
        batches.append(remaining.filter(seconds <= bound))
        remaining = feed.filter(seconds > bound)
    return [*batches, remaining]
