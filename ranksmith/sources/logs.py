"""Append-only tables that use compaction to keep reads efficient as batches accumulate."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from ranksmith.runtime.locations import HadoopPath
from ranksmith.sources.versioned import VersionedTable

_COMPACTION_FAN_IN = 8


class LogTable(VersionedTable):
    """An append-only log with tiered compaction: one directory per 8 versions, per 64 versions, and so on.

    A read scans at most seven directories per tier. Compacted directories are sorted by ``order`` to
    enable data skipping on lookups. Superseded directories are deleted eight versions after a
    compaction, but only if this instance wrote them.
    """

    def __init__(self, spark: SparkSession, path: str, order: Sequence[str]):
        super().__init__(spark, path)
        self._order = list(order)
        self._merged = VersionedTable(spark, f"{path}/merged")

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        super().commit(df, version)
        version = self.latest() if version is None else version
        if _get_compaction_span(version) > 1:
            span_df = self._scan(
                self._cover(
                    after=version - _get_compaction_span(version), before=version + 1
                )
            )
            self._merged.commit(span_df.orderBy(*self._order), version)
            retention_cutoff = version - _COMPACTION_FAN_IN + 1
            self.discard_own(retention_cutoff, needed=self._cover(-1, retention_cutoff))

    def read_all(self, before: int | None = None) -> DataFrame:
        return self.read_since(-1, before)

    def read_since(self, after: int, before: int | None = None) -> DataFrame:
        """Read the versions between ``after`` and ``before`` (exclusive), plus any earlier ones compacted with them."""
        return self._scan(self._cover(after, before))

    def size_since(self, after: int) -> int:
        """Return the number of bytes that :meth:`read_since` would scan."""
        return sum(
            HadoopPath(self._spark, directory).size()
            for directory in self._cover(after, None)
        )

    def discard_own(self, before: int, needed: Collection[str] = ()) -> None:
        super().discard_own(before, needed)
        self._merged.discard_own(before, needed)

    def _cover(self, after: int, before: int | None) -> list[str]:
        """Return the fewest directories that cover each version between ``after`` and ``before`` exactly once."""
        compacted_dirs = self._merged._folders(before)
        dirs_by_version = self._folders(before) | compacted_dirs
        selected_dirs = []
        max_uncovered = max(dirs_by_version, default=after)
        for version in sorted(dirs_by_version, reverse=True):
            if after < version <= max_uncovered:
                selected_dirs.append(dirs_by_version[version])
                max_uncovered = version - (
                    _get_compaction_span(version) if version in compacted_dirs else 1
                )
        return selected_dirs


def _get_compaction_span(version: int) -> int:
    """Return the number of versions in the compacted directory that ends at ``version``."""
    span = 1
    while version and version % (span * _COMPACTION_FAN_IN) == 0:
        span *= _COMPACTION_FAN_IN
    return span
