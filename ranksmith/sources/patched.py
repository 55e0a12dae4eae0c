"""Merge-on-read tables for large merge and streaming targets: a snapshot plus a log of later patches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ranksmith.operators.common.joins import lookup_join
from ranksmith.runtime.scratch import checkpoint, measure
from ranksmith.sources.index_store import push_down_word_filter
from ranksmith.sources.logs import LogTable
from ranksmith.sources.versioned import VersionedTable

# Compaction is worthwhile once the patches reach this fraction of the snapshot's size in bytes.
_COMPACTION_RATIO = 0.25


class MergeOnReadTable(ABC):
    """A table whose write cost is proportional to the size of the change, not the size of the table.

    Patches are compacted into a new snapshot once they span ``patch_limit`` versions and reach a
    quarter of the snapshot's size. A compaction therefore writes at most about five times the patch data.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], patch_limit: int = 16
    ):
        self._keys = list(keys)
        self._patch_limit = patch_limit
        self._snapshots = VersionedTable(spark, f"{path}/snapshots")
        self._patches = LogTable(spark, f"{path}/patches", keys)

    def latest(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        return max(
            [*self._snapshots.versions(), *self._patches.versions()], default=None
        )

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as ``version`` (default: the next one). No-op if the table is at or past that version."""
        latest_version = self.latest()
        if latest_version is None:
            self._snapshots.commit(self._laid_out(df), version)
            return
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        self._patches.commit(
            df.withColumn("_patch", lit(version).cast("long")), version
        )
        base_version = self._snapshots.latest()
        at_limit = version - base_version >= self._patch_limit
        if at_limit and self._patches.size_since(
            base_version
        ) >= _COMPACTION_RATIO * self._snapshots.size(base_version):
            self._snapshots.commit(self._laid_out(self.read()), version)
            # Readers may still be using the previous snapshot and its patches, but nothing older.
            self._snapshots.discard_own(before=base_version)
            self._patches.discard_own(before=base_version)

    @abstractmethod
    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of just before version ``before``, which must be recent."""

    def unfolded(self, before: int | None = None) -> DataFrame:
        """Return the unmerged rows of the snapshot and all later patches; ``_patch`` is null for snapshot rows."""
        snapshot_df = self._snapshots.read(before).withColumn(
            "_patch", lit(None).cast("long")
        )
        if not self._is_patched(before):
            return snapshot_df
        base_version = self._snapshots.latest(before)
        return snapshot_df.unionByName(
            self._patches.read_since(base_version, before).filter(
                col("_patch") > base_version
            )
        )

    def _laid_out(self, snapshot_df: DataFrame) -> DataFrame:
        return snapshot_df

    def _is_patched(self, before: int | None) -> bool:
        return max(self._patches.versions(before), default=-1) > self._snapshots.latest(
            before
        )


class UpsertTable(MergeOnReadTable):
    """A table in which a commit replaces all existing rows for each key it contains. Keys must not be null."""

    def read(self, before: int | None = None) -> DataFrame:
        unmerged_df = self.unfolded(before)
        if not self._is_patched(before):
            return unmerged_df.drop("_patch")
        patches_df = unmerged_df.filter(col("_patch").isNotNull())
        latest_versions_df = patches_df.groupBy(*self._keys).agg(
            F.max("_patch").alias("_newest")
        )
        return (
            lookup_join(unmerged_df, latest_versions_df, self._keys, "left")
            .filter(col("_patch").eqNullSafe(col("_newest")))
            .select(*unmerged_df.drop("_patch").columns)
        )

    def difference(self, version: int) -> DataFrame:
        """Return the changelog of the recent patch ``version``: ``sign`` is 1 for new rows, -1 for replaced rows."""
        patch_df = self._patches.read(before=version + 1)
        patch_version = col("_patch")
        changed_keys = measure(patch_df.select(*self._keys).distinct())
        unmerged_df = push_down_word_filter(
            self.unfolded(before=version), changed_keys, self._keys[0]
        ).unionByName(patch_df)
        replaced_versions_df = (
            lookup_join(
                unmerged_df.filter(patch_version.isNotNull()),
                changed_keys,
                self._keys,
                "left_semi",
            )
            .groupBy(*self._keys)
            .agg(F.max(when(patch_version < version, patch_version)).alias("_replaced"))
        )
        sign = when(patch_version == version, 1).when(
            patch_version.eqNullSafe(col("_replaced")), -1
        )
        return (
            lookup_join(unmerged_df, replaced_versions_df, self._keys)
            .select(*unmerged_df.drop("_patch").columns, sign.alias("sign"))
            .filter(col("sign").isNotNull())
        )

    def _laid_out(self, snapshot_df: DataFrame) -> DataFrame:
        """Sort the snapshot by key, so data skipping limits a small patch to reading the parts it affects."""
        return checkpoint(snapshot_df).orderBy(*self._keys)


class CounterTable(MergeOnReadTable):
    """A table of counters that each commit increments. Counts may be negative; all-zero keys are omitted."""

    def read(self, before: int | None = None) -> DataFrame:
        unmerged_df = self.unfolded(before).drop("_patch")
        counter_cols = [name for name in unmerged_df.columns if name not in self._keys]
        totals_df = unmerged_df.groupBy(*self._keys).agg(
            *(F.sum(name).alias(name) for name in counter_cols)
        )
        return totals_df.filter(
            reduce(lambda acc, name: acc | (col(name) != 0), counter_cols, lit(False))
        )
