"""Versioned Parquet tables with one numbered directory per commit.

A version is committed once its success marker exists, and is immutable from then on. An interrupted
write therefore leaves earlier versions readable, and repeating a write with the same version number
is a no-op. Each table assumes a single writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ranksmith.errors import MissingTableError
from ranksmith.runtime.locations import SUCCESS_MARKER, HadoopPath, ManagedDirectory

_VERSION_DIR_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


class VersionedTable:
    """Versioned Parquet directories, read as snapshots with :meth:`read` or as a log with :meth:`read_all`."""

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        """If ``keep`` is set, a commit deletes this instance's writes that are at least ``keep`` versions old."""
        self._spark = spark
        self._keep = keep
        self._root = HadoopPath(spark, path)
        self._schema: StructType | None = None
        self._finished: set[str] = set()
        self._written: dict[int, ManagedDirectory] = {}

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed versions in ascending order, optionally only those below ``before``."""
        return sorted(self._folders(before))

    def latest(self, before: int | None = None) -> int | None:
        return max(self._folders(before), default=None)

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as ``version`` (default: the next one). No-op if that version is already committed."""
        committed = self._folders()
        version = max(committed, default=-1) + 1 if version is None else version
        if version in committed:
            return
        version_dir = ManagedDirectory.new(self._spark, f"{self._root}/v{version:08d}")
        df.write.parquet(str(version_dir))
        version_dir.mark_finished()
        self._written[version] = version_dir
        self._schema = df.schema
        if self._keep is not None:
            self.discard_own(before=version - self._keep + 1)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version, or the latest one below ``before``."""
        version_dirs = self._folders(before)
        return self._scan([version_dirs[max(version_dirs)]] if version_dirs else [])

    def read_all(self, before: int | None = None) -> DataFrame:
        """Read the union of all committed versions, or of those below ``before``."""
        return self._scan(list(self._folders(before).values()))

    def size(self, version: int) -> int:
        """Return the size of a committed version in bytes."""
        return HadoopPath(self._spark, self._folders()[version]).size()

    def discard_own(self, before: int, needed: Collection[str] = ()) -> None:
        """Delete the versions below ``before`` written by this instance, except the directories in ``needed``."""
        for version, version_dir in list(self._written.items()):
            if version < before and str(version_dir) not in needed:
                self._written.pop(version).remove()

    def _folders(self, before: int | None = None) -> dict[int, str]:
        version_dirs: dict[int, str] = {}
        for name in self._root.names():
            match = _VERSION_DIR_PATTERN.fullmatch(name)
            if match and (
                name in self._finished or self._root.holds(f"{name}/{SUCCESS_MARKER}")
            ):
                self._finished.add(name)
                version_dirs.setdefault(int(match[1]), f"{self._root}/{name}")
        return {
            version: path
            for version, path in version_dirs.items()
            if before is None or version < before
        }

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            raise MissingTableError(f"{self._root} has no complete version to read")
        if self._schema is None:
            self._schema = self._spark.read.parquet(paths[0]).schema
        return self._spark.read.schema(self._schema).parquet(*paths)
